"""Staging: clean the raw sources without changing their grain.

Ids, codes and reason fields pass through untouched; only status and the
dimension text columns are normalised.  Each staged table carries the load
timestamp it was produced with.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorsight.functions.exprs import normalized_status, strip_ws, ts_literal
from priorsight.sources.schemas import REQUEST_COLUMNS


def _loaded(loaded_at: datetime):
    return ts_literal(loaded_at).alias("loaded_at")


def normalize_request_status(requests: DataFrame) -> DataFrame:
    """Replace ``status`` by its trimmed, lower-cased form, keeping column order."""
    return requests.withColumn("status", normalized_status("status"))


def stage_requests(raw: DataFrame, loaded_at: datetime) -> DataFrame:
    """All raw request rows with normalised status and a ``loaded_at`` stamp."""
    cols = [normalized_status("status").alias("status") if c == "status" else F.col(c) for c in REQUEST_COLUMNS]
    return raw.select(*cols, _loaded(loaded_at))


def payer_attributes(raw: DataFrame) -> DataFrame:
    """payer_id, trimmed payer_name, avg_response_hrs and base_denial_rate."""
    return raw.select(
        "payer_id",
        strip_ws("payer_name").alias("payer_name"),
        F.col("avg_response_hrs").cast("double").alias("avg_response_hrs"),
        F.col("base_denial_rate").cast("double").alias("base_denial_rate"),
    )


def stage_payers(raw: DataFrame, loaded_at: datetime) -> DataFrame:
    return payer_attributes(raw).select("*", _loaded(loaded_at))


def procedure_attributes(raw: DataFrame) -> DataFrame:
    """procedure_code as given, trimmed description and specialty, boolean flag."""
    return raw.select(
        "procedure_code",
        strip_ws("description").alias("procedure_description"),
        strip_ws("specialty").alias("specialty"),
        F.col("high_denial").cast("boolean").alias("high_denial_flag"),
    )


def stage_procedures(raw: DataFrame, loaded_at: datetime) -> DataFrame:
    return procedure_attributes(raw).select("*", _loaded(loaded_at))


def provider_attributes(raw: DataFrame) -> DataFrame:
    return raw.select(
        "provider_npi",
        strip_ws("provider_name").alias("provider_name"),
        strip_ws("specialty").alias("provider_specialty"),
        strip_ws("state").alias("provider_state"),
        strip_ws("organization").alias("organization"),
    )


def stage_providers(raw: DataFrame, loaded_at: datetime) -> DataFrame:
    return provider_attributes(raw).select("*", _loaded(loaded_at))
