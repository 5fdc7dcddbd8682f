"""Stored tables: existence checks, full replacement and CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

#: Quoted line breaks keep a file from being split between tasks, so large extracts get many files.
CSV_FILE_RECORDS = 250_000

#: Stands for an unquoted empty field while reading, so that quoted empty text stays text.
CSV_NULL = "\u0001NULL"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Idempotent full refresh: whatever was at ``path`` is replaced by ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv_extract(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headered CSV: no index column, UTC ``yyyy-MM-dd HH:mm:ss`` timestamps with their fractions of a second.

    NULL is an empty field and empty text a quoted one.  Padding is kept, and
    fields with commas, quotes or line breaks are quoted, inner quotes doubled.
    """
    if single_file:
        df = df.coalesce(1)
    limit = 0 if single_file else CSV_FILE_RECORDS
    df.write.mode("overwrite").options(**CSV_OPTIONS, nullValue="", emptyValue='""', maxRecordsPerFile=limit).csv(path)


def read_csv_extract(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read such files back; a malformed record or a value of another type ends the read with an error."""
    options = {"multiLine": True, "mode": "FAILFAST", "nullValue": CSV_NULL, "emptyValue": ""}
    return spark.read.schema(schema).options(**CSV_OPTIONS, **options).csv(path)
