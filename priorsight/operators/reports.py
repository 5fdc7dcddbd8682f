"""Dashboard reports and load profiling over the request feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priorsight.functions.exprs import (
    APPROVED,
    DENIED,
    PENDING,
    avg_hours_half_up,
    hundredths,
    is_decided,
    month_start,
    pct_half_up,
    strip_ws,
    urgency_type,
    utc_date,
)
from priorsight.operators.joins import left_join_dim


#: Base-2 logarithm of a distinct-count sketch's size; its estimates are off by about 1%.
SKETCH_BITS = 14


def denial_reason_mix(requests: DataFrame) -> DataFrame:
    """Each denial reason's count and share of all reasoned denials, ranked."""
    counts = (
        requests.where((F.col("status") == DENIED) & F.col("denial_reason_code").isNotNull())
        .groupBy("denial_reason_code")
        .agg(F.count(F.lit(1)).alias("denials"))
    )
    total = F.sum("denials").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col("denials").desc(), F.col("denial_reason_code")))
    return counts.select(
        "denial_reason_code",
        "denials",
        pct_half_up(F.col("denials"), total).alias("share_pct"),
        rank.alias("rank"),
    )


def denial_reasons_by_payer(requests: DataFrame) -> DataFrame:
    """Denials per (payer, reason) and the reason's share of the payer's denials."""
    counts = (
        requests.where((F.col("status") == DENIED) & F.col("denial_reason_code").isNotNull())
        .groupBy("payer_id", "denial_reason_code")
        .agg(F.count(F.lit(1)).alias("denials"))
    )
    payer_total = F.sum("denials").over(Window.partitionBy("payer_id"))
    return counts.select(
        "payer_id",
        "denial_reason_code",
        "denials",
        pct_half_up(F.col("denials"), payer_total).alias("share_in_payer_pct"),
    )


def _specialty_dim(procedures: DataFrame) -> DataFrame:
    return procedures.select("procedure_code", strip_ws("specialty").alias("procedure_specialty"))


def denial_rate_by_specialty(requests: DataFrame, procedures: DataFrame) -> DataFrame:
    """Denial rate over all current requests per procedure specialty.

    Requests are first counted per procedure code, so the join to the
    procedure table touches one row per code instead of one per request.
    """
    per_code = requests.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == DENIED).alias("d")
    )
    joined = left_join_dim(per_code, _specialty_dim(procedures), "procedure_code")
    agg = joined.groupBy("procedure_specialty").agg(
        F.sum("n").alias("total_requests"), F.sum("d").alias("total_denied")
    )
    return agg.select(
        "procedure_specialty",
        "total_requests",
        "total_denied",
        pct_half_up(F.col("total_denied"), F.col("total_requests")).alias("denial_rate_pct"),
    )


def pending_by_urgency(requests: DataFrame) -> DataFrame:
    return (
        requests.where(F.col("status") == PENDING)
        .groupBy(urgency_type("is_urgent").alias("urgency_type"))
        .agg(F.count(F.lit(1)).alias("pending_count"))
    )


def approval_trend_by_payer(requests: DataFrame) -> DataFrame:
    """Monthly approval rate per payer over decided requests, by submission month."""
    agg = (
        requests.where(is_decided("status"))
        .groupBy("payer_id", month_start("submitted_at").alias("submission_month"))
        .agg(
            F.count(F.lit(1)).alias("decided"),
            F.count_if(F.col("status") == APPROVED).alias("approved"),
        )
    )
    return agg.withColumn("approval_rate_pct", pct_half_up(F.col("approved"), F.col("decided")))


def payer_monthly_compliance(requests: DataFrame) -> DataFrame:
    """SLA compliance and average decision hours per payer and submission month."""
    agg = (
        requests.where(is_decided("status"))
        .groupBy("payer_id", month_start("submitted_at").alias("submission_month"))
        .agg(
            F.count(F.lit(1)).alias("total_decided"),
            F.count_if(F.col("sla_breach_flag") == F.lit(False)).alias("within_sla"),
            F.count_if(F.col("sla_breach_flag")).alias("breached_sla"),
            F.sum(hundredths("elapsed_hours")).alias("_hours_sum"),
            F.count("elapsed_hours").alias("_hours_n"),
        )
    )
    return agg.select(
        "payer_id",
        "submission_month",
        "total_decided",
        "within_sla",
        "breached_sla",
        pct_half_up(F.col("within_sla"), F.col("total_decided")).alias("sla_compliance_pct"),
        avg_hours_half_up(F.col("_hours_sum"), F.col("_hours_n")).alias("avg_elapsed_hrs"),
    )


def payer_specialty_breaches(requests: DataFrame, procedures: DataFrame) -> DataFrame:
    """Breach and denial rates for every (payer, procedure specialty) pair."""
    per_code = requests.groupBy("payer_id", "procedure_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_decided("status")).alias("dec"),
        F.count_if(F.col("sla_breach_flag")).alias("br"),
        F.count_if(F.col("status") == DENIED).alias("den"),
    )
    joined = left_join_dim(per_code, _specialty_dim(procedures), "procedure_code")
    agg = joined.groupBy("payer_id", "procedure_specialty").agg(
        F.sum("n").alias("total_requests"),
        F.sum("dec").alias("decided"),
        F.sum("br").alias("breaches"),
        F.sum("den").alias("_denied"),
    )
    return agg.select(
        "payer_id",
        "procedure_specialty",
        "total_requests",
        "decided",
        "breaches",
        pct_half_up(F.col("breaches"), F.col("decided")).alias("breach_rate_pct"),
        pct_half_up(F.col("_denied"), F.col("total_requests")).alias("denial_rate_pct"),
    )


def outcome_distribution(requests: DataFrame) -> DataFrame:
    """Count and 1-dp share of approved, denied, pending and breached current requests."""
    counts = requests.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == APPROVED).alias("approved"),
        F.count_if(F.col("status") == DENIED).alias("denied"),
        F.count_if(F.col("status") == PENDING).alias("pending"),
        F.count_if(F.col("sla_breach_flag")).alias("breached"),
    )
    long = counts.select(
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("outcome"), F.col(name).alias("request_count"))
                    for name in ("approved", "denied", "pending", "breached")
                ]
            )
        ).alias("o"),
    )
    return long.select(
        "o.outcome",
        "o.request_count",
        pct_half_up(F.col("o.request_count"), F.col("n"), 1).alias("share_pct"),
    )


def status_breakdown(raw: DataFrame) -> DataFrame:
    """Rows per status exactly as delivered, with 1-dp share, largest first."""
    counts = raw.groupBy("status").agg(F.count(F.lit(1)).alias("request_count"))
    total = F.sum("request_count").over(Window.partitionBy())
    return counts.select(
        "status", "request_count", pct_half_up(F.col("request_count"), total, 1).alias("share_pct")
    ).orderBy(F.col("request_count").desc(), F.col("status").asc_nulls_last())


def load_checks(raw: DataFrame) -> DataFrame:
    """Post-load sanity counts over all raw request rows."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("payer_id").alias("distinct_payers"),
        F.count_distinct("procedure_code").alias("distinct_procedures"),
        F.count_if(F.col("sla_breach_flag")).alias("breach_count"),
        F.count_if(F.col("approaching_breach")).alias("approaching_count"),
    )


def approx_load_checks(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count plus HyperLogLog++ estimates of distinct ids, for very large loads.

    Estimates are one sketch per column merged across partitions, so the cost
    does not grow with the number of distinct values.  They are clipped to the
    row count and never 0 when the column has a value.
    """
    cols = {
        "approx_patients": "patient_id",
        "approx_providers": "provider_npi",
        "approx_payers": "payer_id",
        "approx_procedures": "procedure_code",
    }
    agg = raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.approx_count_distinct(c, rsd).alias(f"_{name}") for name, c in cols.items()],
        *[F.count(c).alias(f"_{name}_n") for name, c in cols.items()],
    )
    clipped = [
        F.when(F.col(f"_{name}_n") == 0, F.lit(0).cast("long"))
        .otherwise(F.least(F.greatest(F.col(f"_{name}"), F.lit(1).cast("long")), F.col("row_count")))
        .alias(name)
        for name in cols
    ]
    return agg.select("row_count", *clipped)


def load_summaries(raw: DataFrame) -> DataFrame:
    """One row per load, the rows extracted on one day (UTC): its size and sketches of its patients and providers."""
    return raw.groupBy(utc_date("created_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
        F.hll_sketch_agg("provider_npi", SKETCH_BITS).alias("providers"),
    )


def load_counts(summaries: DataFrame) -> DataFrame:
    """Estimated distinct patients and providers of each load and of all loads up to it, from ``load_summaries`` alone."""
    to_date = Window.partitionBy().orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return summaries.select(
        "load_date",
        "row_count",
        F.hll_sketch_estimate("patients").alias("patients_in_load"),
        F.hll_sketch_estimate(F.hll_union_agg("patients").over(to_date)).alias("patients_to_date"),
        F.hll_sketch_estimate(F.hll_union_agg("providers").over(to_date)).alias("providers_to_date"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and ordered column list of each table, ordered by table name."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"),
            "row_count",
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for name, df in sorted(tables.items())
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("table_name")


def payer_benchmark_gap(requests: DataFrame, payers: DataFrame) -> DataFrame:
    """Actual decision hours and denial rate of each payer beside its published figures.

    Actual figures are over decided current requests; gaps are actual minus
    published, so a positive response gap means the payer is slower than it
    claims.
    """
    decided = requests.where(is_decided("status"))
    agg = decided.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("decided_requests"),
        F.sum(hundredths("elapsed_hours")).alias("_hours_sum"),
        F.count("elapsed_hours").alias("_hours_n"),
        F.count_if(F.col("status") == DENIED).alias("_denied"),
    )
    actual = agg.select(
        "payer_id",
        "decided_requests",
        avg_hours_half_up(F.col("_hours_sum"), F.col("_hours_n")).alias("actual_avg_hrs"),
        pct_half_up(F.col("_denied"), F.col("decided_requests")).alias("actual_denial_rate_pct"),
    )
    dim = payers.select(
        "payer_id",
        strip_ws("payer_name").alias("payer_name"),
        F.col("avg_response_hrs").alias("published_response_hrs"),
        F.round(F.col("base_denial_rate") * 100, 2).alias("published_denial_rate_pct"),
    )
    joined = left_join_dim(actual, dim, "payer_id")
    return joined.select(
        "payer_id",
        "payer_name",
        "decided_requests",
        "published_response_hrs",
        "actual_avg_hrs",
        F.round(F.col("actual_avg_hrs") - F.col("published_response_hrs"), 2).alias("response_gap_hrs"),
        "published_denial_rate_pct",
        "actual_denial_rate_pct",
        F.round(F.col("actual_denial_rate_pct") - F.col("published_denial_rate_pct"), 2).alias("denial_gap_pct"),
    )


def urgency_compliance(requests: DataFrame) -> DataFrame:
    """SLA compliance and decision hours of decided current requests per urgency type."""
    agg = (
        requests.where(is_decided("status"))
        .groupBy(urgency_type("is_urgent").alias("urgency_type"))
        .agg(
            F.count(F.lit(1)).alias("total_decided"),
            F.count_if(F.col("sla_breach_flag") == F.lit(False)).alias("within_sla"),
            F.count_if(F.col("sla_breach_flag")).alias("breached_sla"),
            F.sum(hundredths("elapsed_hours")).alias("_hours_sum"),
            F.count("elapsed_hours").alias("_hours_n"),
        )
    )
    return agg.select(
        "urgency_type",
        "total_decided",
        "within_sla",
        "breached_sla",
        pct_half_up(F.col("within_sla"), F.col("total_decided")).alias("sla_compliance_pct"),
        avg_hours_half_up(F.col("_hours_sum"), F.col("_hours_n")).alias("avg_elapsed_hrs"),
    )


def provider_summary(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Per submitting provider: requests, denials, decisions and SLA breaches with rates.

    Requests are counted per provider_npi first; provider attributes are then
    joined to that aggregate, which has one row per provider.
    """
    agg = requests.groupBy("provider_npi").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status") == DENIED).alias("total_denied"),
        F.count_if(is_decided("status")).alias("decided"),
        F.count_if(F.col("sla_breach_flag")).alias("total_sla_breaches"),
    )
    dim = providers.select(
        "provider_npi",
        strip_ws("provider_name").alias("provider_name"),
        strip_ws("specialty").alias("provider_specialty"),
        strip_ws("organization").alias("organization"),
    )
    joined = left_join_dim(agg, dim, "provider_npi")
    return joined.select(
        "provider_npi",
        "provider_name",
        "provider_specialty",
        "organization",
        "total_requests",
        "total_denied",
        pct_half_up(F.col("total_denied"), F.col("total_requests")).alias("denial_rate_pct"),
        "decided",
        "total_sla_breaches",
        pct_half_up(F.col("total_sla_breaches"), F.col("decided")).alias("sla_breach_rate_pct"),
    )


# Bands of hours left before a pending request's deadline, in display order:
# (label, lower bound exclusive, upper bound inclusive); None means unbounded.
AGING_BANDS = (
    ("overdue", None, 0),
    ("0-12h", 0, 12),
    ("12-24h", 12, 24),
    ("24-48h", 24, 48),
    ("over 48h", 48, None),
)


def pending_aging_buckets(requests: DataFrame) -> DataFrame:
    """Pending current requests per payer and band of hours left before the deadline.

    Hours left is the limit minus the stored age; a request with no stored age
    falls in the band ``unknown``.  Bands with no request have no row.
    """
    left = F.col("sla_limit_hours") - F.col("days_pending")
    band = F.when(left.isNull(), F.lit("unknown"))
    order = F.when(left.isNull(), F.lit(len(AGING_BANDS) + 1))
    for position, (label, low, high) in enumerate(AGING_BANDS, start=1):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (left > F.lit(low))
        if high is not None:
            cond = cond & (left <= F.lit(high))
        band = band.when(cond, F.lit(label))
        order = order.when(cond, F.lit(position))
    return (
        requests.where(F.col("status") == PENDING)
        .groupBy("payer_id", band.alias("aging_band"), order.alias("band_order"))
        .agg(F.count(F.lit(1)).alias("pending_count"))
        .select("payer_id", "aging_band", F.col("band_order").cast("int").alias("band_order"), "pending_count")
    )
