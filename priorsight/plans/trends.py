"""Jobs for reports on how requests develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from priorsight.operators import trends
from priorsight.operators.staging import normalize_request_status
from priorsight.plans.inputs import current, table
from priorsight.plans.sqltext import CURRENT, NORM_STATUS, WEEK, count_when, pct, strip


def run_request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When did each request have which status?"""
    snapshots = table(spark, data_dir, "pa_requests").select("request_id", "created_at", "status")
    return trends.request_status_history(normalize_request_status(snapshots))


def run_payer_decision_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published decision figures per payer, standard and expedited apart."""
    return trends.payer_decision_metrics(current(spark, data_dir, ["payer_id", "status", "is_urgent", "elapsed_hours"]))


def run_payer_weekly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does a backlog build up?"""
    return trends.payer_weekly_backlog(current(spark, data_dir, ["payer_id", "status", "submitted_at", "decided_at"]))


def run_weekly_approval_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payer suddenly approves less?"""
    return trends.weekly_approval_shift(current(spark, data_dir, ["payer_id", "status", "submitted_at"]))


def run_provider_specialty_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are requests outside the submitter's own specialty denied more often?"""
    requests = current(spark, data_dir, ["provider_npi", "procedure_code", "status"])
    return trends.provider_specialty_denials(requests, table(spark, data_dir, "procedures"), table(spark, data_dir, "providers"))


def run_resubmission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does it pay to file a denied request again?"""
    columns = ["patient_id", "procedure_code", "status", "denial_reason_code", "submitted_at", "decided_at"]
    return trends.resubmission_outcomes(current(spark, data_dir, columns))


def run_decision_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long do payers really take, pending requests included?"""
    columns = ["payer_id", "status", "is_urgent", "elapsed_hours", "days_pending"]
    return trends.decision_time_curve(current(spark, data_dir, columns))


def run_payer_adjusted_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payers deny more than their mix of procedures explains?"""
    return trends.payer_adjusted_denials(current(spark, data_dir, ["payer_id", "procedure_code", "status", "is_urgent"]))


def run_candidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How did the patient's earlier requests end, and is the same procedure already on file?"""
    columns = ["request_id", "patient_id", "procedure_code", "submitted_at", "status", "denial_reason_code"]
    return trends.candidate_history(table(spark, data_dir, "auth_candidates"), current(spark, data_dir, columns))


REQUEST_STATUS_HISTORY_SQL = f"""
WITH s AS (SELECT DISTINCT request_id, created_at, {NORM_STATUS} AS status FROM pa_requests),
c AS (SELECT *, row_number() OVER w AS n, lag(status) OVER w AS previous FROM s WINDOW w AS (PARTITION BY request_id ORDER BY created_at)),
p AS (SELECT *, sum(CASE WHEN n = 1 OR status IS DISTINCT FROM previous THEN 1 ELSE 0 END)
                OVER (PARTITION BY request_id ORDER BY created_at) AS period FROM c),
g AS (SELECT request_id, period, min(created_at) AS valid_from, any_value(status) AS status, count(*) AS snapshots FROM p GROUP BY 1, 2)
SELECT request_id, valid_from, lead(valid_from) OVER w AS valid_to, status, snapshots, lead(valid_from) OVER w IS NULL AS is_current
FROM g WINDOW w AS (PARTITION BY request_id ORDER BY period)
"""

PAYER_DECISION_METRICS_SQL = f"""
WITH {CURRENT}
SELECT payer_id, CASE WHEN is_urgent THEN 'Expedited' ELSE 'Standard' END AS urgency_type, count(*) AS decided,
       100.0::DOUBLE * {count_when("status = 'approved'")} / count(*) AS approved_pct,
       100.0::DOUBLE * {count_when("status = 'denied'")} / count(*) AS denied_pct,
       sum(CAST(round(elapsed_hours * 100) AS BIGINT))::DOUBLE / (count(elapsed_hours) * 100.0::DOUBLE) AS avg_hours, median(elapsed_hours) AS median_hours
FROM cur WHERE status IN ('approved', 'denied') GROUP BY 1, 2
"""

_DECISION_WEEK = WEEK.replace("submitted_at", "decided_at")

PAYER_WEEKLY_BACKLOG_SQL = f"""
WITH {CURRENT},
r AS (SELECT payer_id, status, decided_at, {WEEK} AS s, {_DECISION_WEEK} AS d FROM cur),
weeks AS (SELECT s AS week FROM r WHERE s IS NOT NULL UNION SELECT d FROM r WHERE d IS NOT NULL),
grid AS (SELECT * FROM (SELECT DISTINCT payer_id FROM r), weeks)
SELECT g.payer_id, g.week, {count_when('s = week')} AS submitted, {count_when('d = week')} AS decided,
       {count_when("s <= week AND (d > week OR (d IS NULL AND status = 'pending'))")} AS pending_at_week_end
FROM grid g JOIN r ON r.payer_id IS NOT DISTINCT FROM g.payer_id GROUP BY 1, 2
"""

WEEKLY_APPROVAL_SHIFT_SQL = f"""
WITH {CURRENT},
w AS (SELECT payer_id, {WEEK} AS submission_week, count(*) AS decided, {count_when("status = 'approved'")} AS approved
      FROM cur WHERE submitted_at IS NOT NULL AND status IS NOT NULL AND status <> 'pending' GROUP BY 1, 2),
p AS (SELECT a.payer_id, a.submission_week, a.decided, a.approved, 100.0::DOUBLE * a.approved / a.decided AS approval_rate_pct,
             coalesce(sum(b.decided), 0)::BIGINT AS prior_decided, 100.0::DOUBLE * sum(b.approved) / sum(b.decided) AS prior_rate_pct
      FROM w a LEFT JOIN w b ON a.payer_id IS NOT DISTINCT FROM b.payer_id
       AND b.submission_week < a.submission_week AND b.submission_week >= a.submission_week - 28 GROUP BY ALL)
SELECT *, approval_rate_pct - prior_rate_pct AS shift_pts FROM p
"""

PROVIDER_SPECIALTY_DENIALS_SQL = f"""
WITH {CURRENT}
SELECT {strip('v.specialty')} AS provider_specialty, {strip('v.specialty')} = {strip('p.specialty')} AS own_specialty,
       count(*) AS total_requests, {count_when("status = 'denied'")} AS total_denied,
       {pct(count_when("status = 'denied'"), 'count(*)')} AS denial_rate_pct
FROM cur LEFT JOIN providers v ON cur.provider_npi = v.provider_npi LEFT JOIN procedures p ON cur.procedure_code = p.procedure_code
GROUP BY 1, 2
"""

RESUBMISSION_OUTCOMES_SQL = f"""
WITH {CURRENT},
n AS (SELECT d.request_id, b.status, b.submitted_at
      FROM cur d JOIN cur b ON d.patient_id = b.patient_id AND d.procedure_code = b.procedure_code
       AND d.request_id <> b.request_id AND b.submitted_at >= d.decided_at
      WHERE d.status = 'denied'
      QUALIFY row_number() OVER (PARTITION BY d.request_id ORDER BY b.submitted_at, b.request_id) = 1)
SELECT denial_reason_code, count(*) AS denials, count(n.request_id) AS resubmitted,
       {count_when("n.status = 'approved'")} AS approved_later, {count_when("n.status = 'denied'")} AS denied_later,
       sum(epoch_us(n.submitted_at) - epoch_us(decided_at))::DOUBLE / (count(n.request_id) * 86400000000.0::DOUBLE) AS avg_days
FROM cur LEFT JOIN n ON cur.request_id = n.request_id WHERE cur.status = 'denied' GROUP BY 1
"""

CANDIDATE_HISTORY_SQL = f"""
WITH {CURRENT},
h AS (SELECT a.request_id, c.request_id AS past, c.status, c.denial_reason_code, c.submitted_at,
             coalesce(c.procedure_code = a.procedure_code, false) AS same
      FROM auth_candidates a LEFT JOIN cur c ON c.patient_id = a.patient_id AND c.submitted_at < a.submitted_at),
s AS (SELECT * FROM h WHERE same QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY submitted_at DESC, past) = 1)
SELECT h.request_id, count(h.past) AS earlier_requests, {count_when("h.status = 'denied'")} AS earlier_denied,
       any_value(s.past) AS same_procedure_request, any_value(s.status) AS same_procedure_status,
       any_value(s.denial_reason_code) AS same_procedure_reason
FROM h LEFT JOIN s ON h.request_id = s.request_id GROUP BY 1
"""
