"""Loading the sources for a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from priorsight.operators.current import current_requests
from priorsight.operators.staging import normalize_request_status
from priorsight.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def current(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current requests (latest snapshot each) with normalised status.

    ``columns`` keeps the scan narrow: only those request columns are read.
    """
    latest = current_requests(read_table(spark, data_dir, "pa_requests"), columns)
    if "status" in latest.columns:
        latest = normalize_request_status(latest)
    return latest
