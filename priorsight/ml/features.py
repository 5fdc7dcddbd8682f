"""Training rows, value dictionaries and the ten numeric model features.

Categorical codes (payer, procedure, specialty) are numbered from 0 in
sorted order of their distinct values and fed to the trees as ordered
numbers.  Dictionaries are small tables joined back with a checked
broadcast, so they can be stored, inspected and inverted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priorsight.functions.exprs import (
    APPROVED,
    DENIED,
    hour_of_day,
    strip_ws,
    weekday_monday0,
)
from priorsight.operators.joins import checked_broadcast, left_join_dim
from priorsight.policy import POLICY, SlaPolicy

FEATURES = [
    "payer_encoded",
    "procedure_encoded",
    "specialty_encoded",
    "is_urgent",
    "high_denial",
    "avg_response_hrs",
    "base_denial_rate",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
]

TRAINING_COLUMNS = [
    "request_id",
    "payer_id",
    "procedure_code",
    "specialty",
    "is_urgent",
    "high_denial",
    "avg_response_hrs",
    "base_denial_rate",
    "submitted_at",
    "denial_reason_code",
    "target",
]

# Dictionary name -> column of the feature rows it encodes.
ENCODED = {"payer": "payer_id", "procedure": "procedure_code", "specialty": "specialty"}
UNKNOWN_REASON = "UNKNOWN"


def payer_lookup(payers: DataFrame) -> DataFrame:
    return payers.select("payer_id", "avg_response_hrs", "base_denial_rate")


def procedure_lookup(procedures: DataFrame) -> DataFrame:
    return procedures.select("procedure_code", strip_ws("specialty").alias("specialty"), "high_denial")


def training_set(requests: DataFrame, payers: DataFrame, procedures: DataFrame) -> DataFrame:
    """Approved and denied current requests with payer and procedure attributes and a label."""
    decided = requests.where(F.col("status").isin(APPROVED, DENIED)).select(
        "request_id",
        "payer_id",
        "procedure_code",
        "is_urgent",
        "submitted_at",
        "denial_reason_code",
        (F.col("status") == APPROVED).cast("int").alias("target"),
    )
    joined = left_join_dim(decided, payer_lookup(payers), "payer_id")
    joined = left_join_dim(joined, procedure_lookup(procedures), "procedure_code")
    return joined.select(*TRAINING_COLUMNS)


def usable_rows(train: DataFrame) -> DataFrame:
    """Training rows with every attribute a feature needs."""
    needed = ["payer_id", "procedure_code", "specialty", "high_denial", "avg_response_hrs", "base_denial_rate", "submitted_at"]
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.col(c).isNotNull()
    return train.where(cond)


def label_dictionaries(rows: DataFrame) -> DataFrame:
    """The payer, procedure, specialty and reason dictionaries of usable training rows.

    Codes are positions from 0 in binary sort order within each dictionary.
    Each dictionary holds one row per distinct value, so the numbering window
    sorts only distinct values, never request rows.
    """
    parts = [rows.select(F.lit(name).alias("dictionary"), F.col(c).alias("value")) for name, c in ENCODED.items()]
    parts.append(
        rows.where(F.col("target") == 0).select(
            F.lit("reason").alias("dictionary"),
            F.coalesce(F.col("denial_reason_code"), F.lit(UNKNOWN_REASON)).alias("value"),
        )
    )
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    distinct = values.distinct()
    code = F.row_number().over(Window.partitionBy("dictionary").orderBy("value")) - 1
    return distinct.select("dictionary", "value", code.cast("int").alias("code"))


def dictionary(dicts: DataFrame, name: str, column: str, code_column: str) -> DataFrame:
    return dicts.where(F.col("dictionary") == name).select(
        F.col("value").alias(column), F.col("code").alias(code_column)
    )


def _calendar_features(ts: str = "submitted_at") -> dict[str, F.Column]:
    day = weekday_monday0(ts)
    return {
        "hour_of_day": hour_of_day(ts),
        "day_of_week": day,
        "is_weekend": (day >= 5).cast("int"),
    }


def request_features(train: DataFrame, dicts: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The ten numeric features and the label of each usable training row.

    ``carry`` names extra training columns to keep after the label (the reason
    model carries ``denial_reason_code`` this way instead of joining it back).
    """
    rows = usable_rows(train)
    if dicts is None:
        dicts = label_dictionaries(rows)
    encoded = rows
    for name, c in ENCODED.items():
        encoded = encoded.join(checked_broadcast(dictionary(dicts, name, c, f"{name}_encoded")), c, "left")
    cal = _calendar_features()
    return encoded.select(
        "request_id",
        "payer_encoded",
        "procedure_encoded",
        "specialty_encoded",
        F.col("is_urgent").cast("int").alias("is_urgent"),
        F.col("high_denial").cast("int").alias("high_denial"),
        "avg_response_hrs",
        "base_denial_rate",
        cal["hour_of_day"].alias("hour_of_day"),
        cal["day_of_week"].alias("day_of_week"),
        cal["is_weekend"].alias("is_weekend"),
        "target",
        *carry,
    )


def scoring_features(
    candidates: DataFrame,
    dicts: DataFrame,
    payers: DataFrame,
    procedures: DataFrame,
    policy: SlaPolicy = POLICY,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The ten features for new requests, with fallbacks for unseen payers and procedures.

    An unseen payer, procedure or specialty encodes as 0; an unknown procedure
    has the fallback specialty and is not high-denial; an unknown payer gets
    the fallback response time and denial rate.  ``carry`` names request
    columns to keep after the features.
    """
    base = candidates.select("request_id", "payer_id", "procedure_code", "is_urgent", "submitted_at")
    base = left_join_dim(base, payer_lookup(payers), "payer_id")
    known = procedure_lookup(procedures).withColumnRenamed("specialty", "_specialty").withColumn("_known", F.lit(True))
    base = left_join_dim(base, known, "procedure_code")
    base = base.withColumn(
        "specialty", F.when(F.col("_known"), F.col("_specialty")).otherwise(F.lit(policy.fallback_specialty))
    )
    for name, c in ENCODED.items():
        base = base.join(checked_broadcast(dictionary(dicts, name, c, f"{name}_encoded")), c, "left")
    cal = _calendar_features()
    return base.select(
        "request_id",
        F.coalesce("payer_encoded", F.lit(0)).alias("payer_encoded"),
        F.coalesce("procedure_encoded", F.lit(0)).alias("procedure_encoded"),
        F.coalesce("specialty_encoded", F.lit(0)).alias("specialty_encoded"),
        F.col("is_urgent").cast("int").alias("is_urgent"),
        F.coalesce(F.col("high_denial").cast("int"), F.lit(0)).alias("high_denial"),
        F.coalesce("avg_response_hrs", F.lit(policy.fallback_response_hrs)).alias("avg_response_hrs"),
        F.coalesce("base_denial_rate", F.lit(policy.fallback_denial_rate)).alias("base_denial_rate"),
        cal["hour_of_day"].alias("hour_of_day"),
        cal["day_of_week"].alias("day_of_week"),
        cal["is_weekend"].alias("is_weekend"),
        *carry,
    )
