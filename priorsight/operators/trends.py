"""Reports on how requests develop: histories, backlogs, resubmissions and shifts.

All take request rows with normalised status; except for the history they
expect current requests, one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priorsight.functions.exprs import (
    APPROVED,
    DENIED,
    MICROS_PER_DAY,
    PENDING,
    hundredths,
    is_decided,
    pct_half_up,
    strip_ws,
    urgency_type,
    week_start,
)
from priorsight.operators.joins import left_join_dim


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, 100.0 * part / whole)


def request_status_history(snapshots: DataFrame) -> DataFrame:
    """The periods in which each request held one status, from all its snapshots.

    Repeated deliveries of a snapshot count once; a missing status is a status.
    """
    per_request = Window.partitionBy("request_id").orderBy("created_at")
    once = snapshots.groupBy("request_id", "created_at").agg(F.first("status").alias("status"))
    previous = F.lag(F.struct("status")).over(per_request)
    changed = once.withColumn("starts", (previous.isNull() | ~previous["status"].eqNullSafe(F.col("status"))).cast("int"))
    periods = (
        changed.withColumn("period", F.sum("starts").over(per_request))
        .groupBy("request_id", "period")
        .agg(F.min("created_at").alias("valid_from"), F.first("status").alias("status"), F.count("*").alias("snapshots"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("request_id").orderBy("period"))
    return periods.withColumn("valid_to", following).select(
        "request_id", "valid_from", "valid_to", "status", "snapshots", F.col("valid_to").isNull().alias("is_current")
    )


def payer_decision_metrics(requests: DataFrame) -> DataFrame:
    """Approval and denial shares with mean and exact median decision hours, per payer and urgency."""
    decided = requests.where(F.col("status").isin(APPROVED, DENIED))
    return decided.groupBy("payer_id", urgency_type("is_urgent").alias("urgency_type")).agg(
        F.count("*").alias("decided"),
        _share(F.count_if(F.col("status") == APPROVED), F.count("*")).alias("approved_pct"),
        _share(F.count_if(F.col("status") == DENIED), F.count("*")).alias("denied_pct"),
        (F.sum(hundredths("elapsed_hours")) / (F.count("elapsed_hours") * 100.0)).alias("avg_hours"),
        F.median("elapsed_hours").alias("median_hours"),
    )


def payer_weekly_backlog(requests: DataFrame) -> DataFrame:
    """Requests submitted, decided and still pending at week end, for every payer and every active week.

    Requests are counted per payer and week first; the backlog is a running
    sum of arrivals minus departures over those few rows.
    """
    submitted, decided = week_start("submitted_at"), week_start("decided_at")
    # A request waits from its submission week until the week it is decided in; one without a decision only if pending.
    waits = F.col("submitted_at").isNotNull() & (F.col("decided_at").isNotNull() | F.coalesce(F.col("status") == PENDING, F.lit(False)))
    leaves = F.when(waits, F.greatest(submitted, decided))
    events = F.array(
        F.struct(submitted.alias("week"), F.lit(1).alias("s"), F.lit(0).alias("d"), waits.cast("int").alias("p")),
        F.struct(decided.alias("week"), F.lit(0).alias("s"), F.lit(1).alias("d"), F.lit(0).alias("p")),
        F.struct(
            F.when(F.col("decided_at").isNotNull(), leaves).alias("week"), F.lit(0).alias("s"), F.lit(0).alias("d"), F.lit(-1).alias("p")
        ),
    )
    counts = (
        requests.select("payer_id", F.explode(events).alias("e"))
        .groupBy("payer_id", "e.week")
        .agg(F.sum("e.s").alias("s"), F.sum("e.d").alias("d"), F.sum("e.p").alias("p"))
    )
    # One row per payer with all active weeks: both lists are small summaries of the counts.
    weeks = counts.where("week is not null").agg(F.array_sort(F.collect_set("week")).alias("weeks"))
    payers = counts.select("payer_id").distinct()
    grid = payers.join(F.broadcast(weeks)).select("payer_id", F.explode("weeks").alias("week"))
    zero = grid.select("payer_id", "week", *[F.lit(0).cast("long").alias(c) for c in "sdp"])
    filled = counts.where("week is not null").unionByName(zero).groupBy("payer_id", "week").agg(*[F.sum(c).alias(c) for c in "sdp"])
    running = F.sum("p").over(Window.partitionBy("payer_id").orderBy("week"))
    return filled.select(
        "payer_id", "week", F.col("s").alias("submitted"), F.col("d").alias("decided"), running.alias("pending_at_week_end")
    )


def weekly_approval_shift(requests: DataFrame) -> DataFrame:
    """Weekly approval rate per payer beside the rate of its four preceding calendar weeks."""
    weekly = (
        requests.where(is_decided("status") & F.col("submitted_at").isNotNull())
        .groupBy("payer_id", week_start("submitted_at").alias("submission_week"))
        .agg(F.count("*").alias("decided"), F.count_if(F.col("status") == APPROVED).alias("approved"))
    )
    before = Window.partitionBy("payer_id").orderBy(F.unix_date("submission_week")).rangeBetween(-28, -1)
    prior = F.coalesce(F.sum("decided").over(before), F.lit(0))
    return (
        weekly.withColumn("approval_rate_pct", _share(F.col("approved"), F.col("decided")))
        .withColumn("prior_decided", prior)
        .withColumn("prior_rate_pct", _share(F.sum("approved").over(before), prior))
        .withColumn("shift_pts", F.col("approval_rate_pct") - F.col("prior_rate_pct"))
    )


def provider_specialty_denials(requests: DataFrame, procedures: DataFrame, providers: DataFrame) -> DataFrame:
    """Denial rate by the submitter's specialty, for procedures inside and outside it."""
    counts = requests.groupBy("provider_npi", "procedure_code").agg(
        F.count("*").alias("n"), F.count_if(F.col("status") == DENIED).alias("d")
    )
    known = left_join_dim(counts, providers.select("provider_npi", strip_ws("specialty").alias("provider_specialty")), "provider_npi")
    known = left_join_dim(known, procedures.select("procedure_code", strip_ws("specialty").alias("specialty")), "procedure_code")
    own = F.col("provider_specialty") == F.col("specialty")
    totals = known.groupBy("provider_specialty", own.alias("own_specialty")).agg(
        F.sum("n").alias("total_requests"), F.sum("d").alias("total_denied")
    )
    return totals.withColumn("denial_rate_pct", pct_half_up(F.col("total_denied"), F.col("total_requests")))


def resubmission_outcomes(requests: DataFrame) -> DataFrame:
    """How often denied requests are filed again, how soon, and with what outcome, per denial reason.

    A resubmission is the patient's next request for the same procedure at or
    after the denial.  One ordered pass per patient and procedure finds it.
    """
    denied = F.coalesce(F.col("status") == DENIED, F.lit(False))
    filed = F.struct("submitted_at", "request_id", "status")
    matchable = F.col("patient_id").isNotNull() & F.col("procedure_code").isNotNull()
    # Denials sort before requests filed at the same instant, so those count as later ones.
    events = F.array(
        F.struct(F.when(denied, F.col("decided_at")).alias("at"), F.lit(0).alias("kind"), F.lit("").alias("id")),
        F.struct(F.col("submitted_at").alias("at"), F.lit(1).alias("kind"), F.col("request_id").alias("id")),
    )
    laid = (
        requests.where(matchable)
        .select("patient_id", "procedure_code", "request_id", "denial_reason_code", filed.alias("filed"), F.explode(events).alias("e"))
        .where("e.at is not null")
    )
    latest_first = Window.partitionBy("patient_id", "procedure_code").orderBy(*[F.desc(f"e.{c}") for c in ("at", "kind", "id")])
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    is_request = F.col("e.kind") == 1
    chained = laid.withColumn("next", F.last(F.when(is_request, F.col("filed")), ignorenulls=True).over(later))
    # A request submitted after its own denial (a wrong clock) is not its own resubmission: the one behind it is.
    behind = F.last(F.when(is_request, F.struct("next")), ignorenulls=True).over(later)["next"]
    chained = chained.withColumn("behind", behind)
    following = F.when(F.col("next.request_id") == F.col("request_id"), F.col("behind")).otherwise(F.col("next"))
    found = chained.withColumn("next", following).where("e.kind = 0 and next is not null")
    waited = F.unix_micros("next.submitted_at") - F.unix_micros("e.at")
    again = found.groupBy("denial_reason_code").agg(
        F.count("*").alias("resubmitted"),
        F.count_if(F.col("next.status") == APPROVED).alias("approved_later"),
        F.count_if(F.col("next.status") == DENIED).alias("denied_later"),
        (F.sum(waited) / (F.count("*") * float(MICROS_PER_DAY))).alias("avg_days"),
    )
    denials = requests.where(denied).groupBy("denial_reason_code").agg(F.count("*").alias("denials"))
    again = again.withColumnRenamed("denial_reason_code", "reason")
    joined = denials.join(again, F.col("denial_reason_code").eqNullSafe(F.col("reason")), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("resubmitted", "approved_later", "denied_later")]
    return joined.select("denial_reason_code", "denials", *counts, "avg_days")


def decision_time_curve(requests: DataFrame) -> DataFrame:
    """Share of requests still undecided after each number of hours, per payer and urgency (Kaplan-Meier estimate).

    Pending requests count as open up to their age.  Requests are counted per
    number of hours first, so the running figures pass over distinct hours.
    """
    decided = is_decided("status")
    hours = F.when(decided, F.col("elapsed_hours")).when(F.col("status") == PENDING, F.col("days_pending"))
    group = ["payer_id", "urgency_type"]
    counts = (
        requests.select("payer_id", urgency_type("is_urgent").alias("urgency_type"), hours.alias("hours"), decided.alias("decided"))
        .where("hours is not null")
        .groupBy(*group, "hours")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("decided").alias("decided"))
    )
    later = Window.partitionBy(*group).orderBy(F.desc("hours"))
    so_far = Window.partitionBy(*group).orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("n").over(later)).where("decided > 0")
    left = F.product(1 - F.col("decided") / F.col("at_risk")).over(so_far)
    return at_risk.select(*group, "hours", "at_risk", "decided", left.alias("undecided_share"))


def payer_adjusted_denials(requests: DataFrame) -> DataFrame:
    """Each payer's denials beside those expected from how often all payers deny the same procedures and urgencies."""
    cells = (
        requests.where(F.col("status").isin(APPROVED, DENIED))
        .groupBy("payer_id", "procedure_code", "is_urgent")
        .agg(F.count(F.lit(1)).alias("decided"), F.count_if(F.col("status") == DENIED).alias("denied"))
    )
    alike = Window.partitionBy("procedure_code", "is_urgent")
    expected = F.col("decided") * F.sum("denied").over(alike) / F.sum("decided").over(alike)
    per_payer = cells.withColumn("expected", expected).groupBy("payer_id").agg(
        F.sum("decided").alias("decided"), F.sum("denied").alias("denied"), F.sum("expected").alias("expected_denials")
    )
    return per_payer.withColumn("denial_ratio", F.when(F.col("expected_denials") > 0, F.col("denied") / F.col("expected_denials")))


def candidate_history(candidates: DataFrame, requests: DataFrame) -> DataFrame:
    """How each candidate's patient fared with earlier requests, and the last one for the same procedure."""
    earlier = requests.select(
        "patient_id", F.struct("request_id", "procedure_code", "submitted_at", "status", "denial_reason_code").alias("past")
    )
    past = F.col("past")
    mine = (F.col("patient_id") == F.col("patient")) & (past["submitted_at"] < F.col("submitted_at"))
    new = candidates.select("request_id", F.col("patient_id").alias("patient"), "procedure_code", "submitted_at")
    last = F.struct(
        (-F.unix_micros(past["submitted_at"])).alias("age"), past["request_id"].alias("request"),
        past["status"].alias("status"), past["denial_reason_code"].alias("reason"),
    )
    found = new.join(earlier, mine, "left").groupBy("request_id").agg(
        F.count("past").alias("earlier_requests"),
        F.count_if(past["status"] == DENIED).alias("earlier_denied"),
        F.min(F.when(past["procedure_code"] == F.col("procedure_code"), last)).alias("same"),
    )
    return found.select(
        "request_id", "earlier_requests", "earlier_denied", F.col("same.request").alias("same_procedure_request"),
        F.col("same.status").alias("same_procedure_status"), F.col("same.reason").alias("same_procedure_reason"),
    )
