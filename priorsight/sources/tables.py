"""Reading the sources with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from priorsight.sources.schemas import SOURCES
from priorsight.sources.storage import read_csv_extract


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table stored as Parquet, enforcing its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(table_path(data_dir, name))


def read_csv_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headered CSV export of a source with its declared schema."""
    return read_csv_extract(spark, path, SOURCES[name])
