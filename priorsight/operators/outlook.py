"""What to expect: breach risk of pending requests, and how far new requests depart from known ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priorsight.functions.exprs import PENDING, hour_of_day, is_decided, weekday_monday0
from priorsight.operators.joins import left_join_dim

DRIFT_FEATURES = [
    "payer_id",
    "procedure_code",
    "specialty",
    "is_urgent",
    "high_denial",
    "avg_response_hrs",
    "base_denial_rate",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
]


def pending_breach_risk(requests: DataFrame) -> DataFrame:
    """Share of comparable decided requests that took longer than each pending request's limit.

    Comparable are those of the same payer and urgency that were still open at
    the pending request's age.  Decided requests are counted per number of
    hours first, so the running counts pass over distinct hours, not requests.
    """
    group = ["payer_id", "is_urgent"]
    age, limit = F.col("days_pending"), F.col("sla_limit_hours").cast("double")
    pending = requests.where(F.col("status") == PENDING).select("request_id", *group, age, limit.alias("limit"))
    decided = requests.where(is_decided("status")).select(*group, F.col("elapsed_hours").alias("hours"), F.lit(1).alias("n"))
    asked = pending.select(*group, F.explode(F.array("days_pending", "limit")).alias("hours"), F.lit(0).alias("n"))
    known = decided.unionByName(asked).where("payer_id is not null and hours is not null")
    longer = Window.partitionBy(*group).orderBy(F.col("hours").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = known.groupBy(*group, "hours").agg(F.sum("n").alias("n"))
    counts = counts.select(*group, "hours", F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("n"))
    joined = pending.join(counts.withColumnsRenamed({"hours": "days_pending", "n": "open"}), [*group, "days_pending"], "left")
    joined = joined.join(counts.withColumnsRenamed({"hours": "limit", "n": "late"}), [*group, "limit"], "left")
    comparables = F.coalesce("open", F.lit(0))
    risk = F.when(age >= F.col("limit"), 1.0).when(comparables > 0, F.col("late") / comparables)
    return joined.select("request_id", "payer_id", comparables.alias("comparables"), risk.alias("breach_risk"))


def candidate_drift(known: DataFrame, candidates: DataFrame, payers: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per feature, the total variation distance between known and new requests, and the share of unseen values.

    ``known`` has its payer and procedure attributes already; ``payers`` and
    ``procedures`` hold those of ``candidates``.  NULL counts as a value.
    """
    new = left_join_dim(left_join_dim(candidates, payers, "payer_id"), procedures, "procedure_code")

    def values(rows: DataFrame, side: int) -> DataFrame:
        day = weekday_monday0("submitted_at")
        rows = rows.withColumns({"hour_of_day": hour_of_day("submitted_at"), "day_of_week": day, "is_weekend": day >= 5})
        pairs = [F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value")) for name in DRIFT_FEATURES]
        return rows.select(F.inline(F.array(*pairs))).withColumn("side", F.lit(side))

    # A row on neither side names every feature even where there are no requests.
    names = known.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, DRIFT_FEATURES))).alias("feature"), F.lit(None).cast("string").alias("value"), F.lit(2).alias("side")
    )
    counts = (
        values(known, 0).unionByName(values(new, 1)).unionByName(names)
        .groupBy("feature", "value")
        .agg(*[F.count_if(F.col("side") == side).cast("decimal(19,0)").alias(name) for side, name in enumerate(("old", "new"))])
    )
    per_feature = Window.partitionBy("feature")
    totals = counts.withColumns({"all_old": F.sum("old").over(per_feature).cast("decimal(19,0)"),
                                 "all_new": F.sum("new").over(per_feature).cast("decimal(19,0)")})
    # Whole numbers up to the last division, so that equal shares differ by exactly nothing.
    gap = F.sum(F.abs(F.col("old") * F.col("all_new") - F.col("new") * F.col("all_old"))).cast("double")
    unseen = F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).cast("double")
    both = (F.col("all_old") > 0) & (F.col("all_new") > 0)
    old, new_rows = F.col("all_old").cast("double"), F.col("all_new").cast("double")
    return (
        totals.groupBy("feature", "all_old", "all_new")
        .agg(gap.alias("gap"), unseen.alias("unseen"))
        .select("feature", F.when(both, F.col("gap") / (2 * old * new_rows)).alias("distance"),
                F.when(both, F.col("unseen") / new_rows).alias("unseen_share"))
    )
