"""The published marts: payer, procedure and weekly summaries and the SLA watchlist.

Summaries aggregate the current requests first and join dimension attributes
to the (small) aggregate afterwards, so the fact is never widened for them.
Counts and sums use partial aggregation; rates are rounded exactly from
integer counts and summed hundredths of an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorsight.functions.exprs import (
    APPROVED,
    DENIED,
    PENDING,
    avg_hours_half_up,
    hundredths,
    is_decided,
    pct_half_up,
    week_start,
)
from priorsight.operators.joins import left_join_dim
from priorsight.operators.staging import payer_attributes, procedure_attributes

PAYER_SUMMARY_COLUMNS = [
    "payer_id",
    "payer_name",
    "payer_avg_response_hrs",
    "payer_base_denial_rate",
    "total_requests",
    "total_approved",
    "total_denied",
    "total_pending",
    "denial_rate_pct",
    "avg_approval_hrs",
    "min_approval_hrs",
    "max_approval_hrs",
    "total_sla_breaches",
    "sla_breach_rate_pct",
    "requests_approaching_breach",
]

PROCEDURE_SUMMARY_COLUMNS = [
    "procedure_code",
    "procedure_description",
    "procedure_specialty",
    "high_denial_flag",
    "total_requests",
    "total_denied",
    "denial_rate_pct",
    "avg_approval_hrs",
    "total_sla_breaches",
    "top_denial_reason",
]

WEEKLY_COLUMNS = [
    "submission_week",
    "total_decided",
    "within_sla",
    "breached_sla",
    "sla_compliance_pct",
    "avg_elapsed_hrs",
    "total_denied",
    "denial_rate_pct",
]

#: What the watchlist needs of a request: long denial texts are neither read nor shuffled.
WATCH_REQUEST_COLUMNS = [
    "request_id",
    "patient_id",
    "provider_npi",
    "payer_id",
    "procedure_code",
    "submitted_at",
    "status",
    "is_urgent",
    "sla_limit_hours",
    "sla_breach_flag",
    "approaching_breach",
    "days_pending",
    "auto_approve_score",
]

WATCHLIST_COLUMNS = [
    "request_id",
    "patient_id",
    "provider_npi",
    "provider_name",
    "provider_specialty",
    "payer_id",
    "payer_name",
    "procedure_code",
    "procedure_description",
    "submitted_at",
    "urgency_type",
    "sla_limit_hours",
    "days_pending",
    "hours_until_breach",
    "sla_status",
    "approaching_breach",
    "auto_approve_score",
]


def _status_is(value: str) -> F.Column:
    return F.col("status") == value


def _decided_hours() -> F.Column:
    return F.when(is_decided("status"), F.col("elapsed_hours"))


def payer_summary(requests: DataFrame, payers: DataFrame) -> DataFrame:
    """Per payer_id (NULL is one group) over status-normalised current requests."""
    decided_hours = _decided_hours()
    agg = requests.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(_status_is(APPROVED)).alias("total_approved"),
        F.count_if(_status_is(DENIED)).alias("total_denied"),
        F.count_if(_status_is(PENDING)).alias("total_pending"),
        F.count_if(is_decided("status")).alias("_decided"),
        F.sum(hundredths(decided_hours)).alias("_hours_sum"),
        F.count(decided_hours).alias("_hours_n"),
        F.min(decided_hours).alias("_hours_min"),
        F.max(decided_hours).alias("_hours_max"),
        F.count_if(F.col("sla_breach_flag")).alias("total_sla_breaches"),
        F.count_if(F.col("approaching_breach")).alias("requests_approaching_breach"),
    )
    summary = agg.select(
        "payer_id",
        "total_requests",
        "total_approved",
        "total_denied",
        "total_pending",
        pct_half_up(F.col("total_denied"), F.col("total_requests")).alias("denial_rate_pct"),
        avg_hours_half_up(F.col("_hours_sum"), F.col("_hours_n")).alias("avg_approval_hrs"),
        F.round("_hours_min", 2).alias("min_approval_hrs"),
        F.round("_hours_max", 2).alias("max_approval_hrs"),
        "total_sla_breaches",
        pct_half_up(F.col("total_sla_breaches"), F.col("_decided")).alias("sla_breach_rate_pct"),
        "requests_approaching_breach",
    )
    dim = payer_attributes(payers).withColumnsRenamed(
        {"avg_response_hrs": "payer_avg_response_hrs", "base_denial_rate": "payer_base_denial_rate"}
    )
    return (
        left_join_dim(summary, dim, "payer_id")
        .select(*PAYER_SUMMARY_COLUMNS)
        .orderBy(F.col("avg_approval_hrs").desc_nulls_last(), F.col("payer_id").asc_nulls_last())
    )


def top_denial_reason(requests: DataFrame) -> DataFrame:
    """Most frequent non-NULL reason code per procedure_code, any status.

    Ties go to the smallest code.  Counting per (procedure, reason) first keeps
    the per-procedure pick to a handful of rows, whatever the data volume.
    """
    counts = (
        requests.where(F.col("denial_reason_code").isNotNull())
        .groupBy("procedure_code", "denial_reason_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("procedure_code").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("denial_reason_code").alias("code"))).alias("b")
    )
    return best.select(
        "procedure_code",
        F.col("b.code").alias("top_denial_reason"),
        (-F.col("b.neg_n")).alias("reason_count"),
    )


def procedure_summary(requests: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per procedure_code (exact, NULL is one group) with its top denial reason."""
    decided_hours = _decided_hours()
    agg = requests.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(_status_is(DENIED)).alias("total_denied"),
        F.sum(hundredths(decided_hours)).alias("_hours_sum"),
        F.count(decided_hours).alias("_hours_n"),
        F.count_if(F.col("sla_breach_flag")).alias("total_sla_breaches"),
    )
    summary = agg.select(
        "procedure_code",
        "total_requests",
        "total_denied",
        pct_half_up(F.col("total_denied"), F.col("total_requests")).alias("denial_rate_pct"),
        avg_hours_half_up(F.col("_hours_sum"), F.col("_hours_n")).alias("avg_approval_hrs"),
        "total_sla_breaches",
    )
    top = top_denial_reason(requests).select(
        F.col("procedure_code").alias("_code"), "top_denial_reason"
    )
    with_top = summary.join(top, summary["procedure_code"].eqNullSafe(top["_code"]), "left").drop("_code")
    dim = procedure_attributes(procedures).withColumnRenamed("specialty", "procedure_specialty")
    return (
        left_join_dim(with_top, dim, "procedure_code")
        .select(*PROCEDURE_SUMMARY_COLUMNS)
        .orderBy(F.col("denial_rate_pct").desc_nulls_last(), F.col("procedure_code").asc_nulls_last())
    )


WEEKLY_PARTS = ["total_decided", "within_sla", "breached_sla", "_hours_sum", "_hours_n", "total_denied"]


def weekly_compliance(requests: DataFrame) -> DataFrame:
    """Decided current requests per Monday-start submission week (NULL week is one group)."""
    return weekly_from_counts(weekly_counts(requests))


def weekly_counts(requests: DataFrame, *group_by: str) -> DataFrame:
    """Additive weekly counts of decided requests, optionally per extra group."""
    decided = requests.where(is_decided("status"))
    return decided.groupBy(*group_by, week_start("submitted_at").alias("submission_week")).agg(
        F.count(F.lit(1)).alias("total_decided"),
        F.count_if(F.col("sla_breach_flag") == F.lit(False)).alias("within_sla"),
        F.count_if(F.col("sla_breach_flag")).alias("breached_sla"),
        F.sum(hundredths("elapsed_hours")).alias("_hours_sum"),
        F.count("elapsed_hours").alias("_hours_n"),
        F.count_if(_status_is(DENIED)).alias("total_denied"),
    )


def weekly_from_counts(agg: DataFrame) -> DataFrame:
    """Rates of the weekly mart from its additive counts (shared with streaming)."""
    return agg.select(
        "submission_week",
        "total_decided",
        "within_sla",
        "breached_sla",
        pct_half_up(F.col("within_sla"), F.col("total_decided")).alias("sla_compliance_pct"),
        avg_hours_half_up(F.col("_hours_sum"), F.col("_hours_n")).alias("avg_elapsed_hrs"),
        "total_denied",
        pct_half_up(F.col("total_denied"), F.col("total_decided")).alias("denial_rate_pct"),
    ).orderBy(F.col("submission_week").asc_nulls_last())


def watchlist_condition() -> F.Column:
    """Pending and either flagged as approaching or already at the limit."""
    return (F.col("status") == PENDING) & (
        F.col("approaching_breach") | (F.col("days_pending") >= F.col("sla_limit_hours"))
    )


def sla_watch(enriched: DataFrame) -> DataFrame:
    """Pending requests near or past their limit, soonest deadline first."""
    return (
        enriched.where(watchlist_condition())
        .select(*WATCHLIST_COLUMNS)
        .orderBy(
            F.col("hours_until_breach").asc_nulls_last(),
            F.col("days_pending").desc_nulls_last(),
            F.col("request_id"),
        )
    )


def summary_marts(enriched: DataFrame, payers: DataFrame, procedures: DataFrame) -> dict[str, DataFrame]:
    """The four marts that are built from the enriched request fact, by name."""
    return {
        "payer_summary": payer_summary(enriched, payers),
        "procedure_summary": procedure_summary(enriched, procedures),
        "weekly_compliance": weekly_compliance(enriched),
        "sla_watch": sla_watch(enriched),
    }
