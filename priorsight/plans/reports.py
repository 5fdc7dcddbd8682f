"""Jobs for dashboard reports and load profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from priorsight.operators import reports
from priorsight.plans.inputs import current, table
from priorsight.plans.sqltext import CURRENT, MONTH, avg_hours, count_when, pct, strip
from priorsight.sources.schemas import SOURCES

_DECIDED = "status IS NOT NULL AND status <> 'pending'"


def run_denial_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each denial reason's count and share of reasoned denials, ranked."""
    return reports.denial_reason_mix(current(spark, data_dir, ["status", "denial_reason_code"]))


def run_denial_reasons_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denials per payer and reason with the share within the payer."""
    return reports.denial_reasons_by_payer(current(spark, data_dir, ["payer_id", "status", "denial_reason_code"]))


def run_denial_rate_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial rate over all current requests per procedure specialty."""
    return reports.denial_rate_by_specialty(
        current(spark, data_dir, ["procedure_code", "status"]), table(spark, data_dir, "procedures")
    )


def run_pending_by_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending current requests per urgency type."""
    return reports.pending_by_urgency(current(spark, data_dir, ["status", "is_urgent"]))


def run_approval_trend_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly approval rate per payer over decided requests."""
    return reports.approval_trend_by_payer(current(spark, data_dir, ["payer_id", "status", "submitted_at"]))


def run_payer_monthly_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """SLA compliance and decision hours per payer and submission month."""
    cols = ["payer_id", "status", "submitted_at", "sla_breach_flag", "elapsed_hours"]
    return reports.payer_monthly_compliance(current(spark, data_dir, cols))


def run_payer_specialty_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach and denial rates per payer and procedure specialty."""
    cols = ["payer_id", "procedure_code", "status", "sla_breach_flag"]
    return reports.payer_specialty_breaches(current(spark, data_dir, cols), table(spark, data_dir, "procedures"))


def run_outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of approved, denied, pending and breached current requests."""
    return reports.outcome_distribution(current(spark, data_dir, ["status", "sla_breach_flag"]))


def run_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per status value as delivered, with share."""
    return reports.status_breakdown(table(spark, data_dir, "pa_requests"))


def run_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct payers and procedures, breach and approaching counts."""
    return reports.load_checks(table(spark, data_dir, "pa_requests"))


def run_approx_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients, providers, payers and procedures."""
    return reports.approx_load_checks(table(spark, data_dir, "pa_requests"))


def run_payer_benchmark_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual vs published response time and denial rate per payer."""
    cols = ["payer_id", "status", "elapsed_hours"]
    return reports.payer_benchmark_gap(current(spark, data_dir, cols), table(spark, data_dir, "payers"))


def run_urgency_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """SLA compliance of decided requests, expedited against standard."""
    cols = ["status", "is_urgent", "sla_breach_flag", "elapsed_hours"]
    return reports.urgency_compliance(current(spark, data_dir, cols))


def run_provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, denial rate and SLA breach rate per submitting provider."""
    cols = ["provider_npi", "status", "sla_breach_flag"]
    return reports.provider_summary(current(spark, data_dir, cols), table(spark, data_dir, "providers"))


def run_pending_aging_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending requests per payer by hours left before their deadline."""
    cols = ["payer_id", "status", "sla_limit_hours", "days_pending"]
    return reports.pending_aging_buckets(current(spark, data_dir, cols))


def run_profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column list of each raw source, ordered by name."""
    return reports.profile_tables({name: table(spark, data_dir, name) for name in SOURCES})


DENIAL_REASON_MIX_SQL = f"""
WITH {CURRENT},
c AS (SELECT denial_reason_code, count(*) AS denials FROM cur
      WHERE status = 'denied' AND denial_reason_code IS NOT NULL GROUP BY 1)
SELECT denial_reason_code, denials, {pct('denials', 'sum(denials) OVER ()')} AS share_pct,
       CAST(row_number() OVER (ORDER BY denials DESC, denial_reason_code) AS INTEGER) AS rank
FROM c
"""

DENIAL_REASONS_BY_PAYER_SQL = f"""
WITH {CURRENT},
c AS (SELECT payer_id, denial_reason_code, count(*) AS denials FROM cur
      WHERE status = 'denied' AND denial_reason_code IS NOT NULL GROUP BY 1, 2)
SELECT payer_id, denial_reason_code, denials,
       {pct('denials', 'sum(denials) OVER (PARTITION BY payer_id)')} AS share_in_payer_pct
FROM c
"""

DENIAL_RATE_BY_SPECIALTY_SQL = f"""
WITH {CURRENT}
SELECT {strip('p.specialty')} AS procedure_specialty, count(*) AS total_requests,
       {count_when("status = 'denied'")} AS total_denied,
       {pct(count_when("status = 'denied'"), 'count(*)')} AS denial_rate_pct
FROM cur LEFT JOIN procedures p ON cur.procedure_code = p.procedure_code
GROUP BY 1
"""

PENDING_BY_URGENCY_SQL = f"""
WITH {CURRENT}
SELECT CASE WHEN is_urgent THEN 'Expedited' ELSE 'Standard' END AS urgency_type, count(*) AS pending_count
FROM cur WHERE status = 'pending' GROUP BY 1
"""

APPROVAL_TREND_BY_PAYER_SQL = f"""
WITH {CURRENT}
SELECT payer_id, {MONTH} AS submission_month, count(*) AS decided,
       {count_when("status = 'approved'")} AS approved,
       {pct(count_when("status = 'approved'"), 'count(*)')} AS approval_rate_pct
FROM cur WHERE {_DECIDED} GROUP BY 1, 2
"""

PAYER_MONTHLY_COMPLIANCE_SQL = f"""
WITH {CURRENT}
SELECT payer_id, {MONTH} AS submission_month, count(*) AS total_decided,
       {count_when('sla_breach_flag = false')} AS within_sla,
       {count_when('sla_breach_flag')} AS breached_sla,
       {pct(count_when('sla_breach_flag = false'), 'count(*)')} AS sla_compliance_pct,
       {avg_hours('elapsed_hours')} AS avg_elapsed_hrs
FROM cur WHERE {_DECIDED} GROUP BY 1, 2
"""

PAYER_SPECIALTY_BREACHES_SQL = f"""
WITH {CURRENT}
SELECT payer_id, {strip('p.specialty')} AS procedure_specialty, count(*) AS total_requests,
       {count_when(_DECIDED)} AS decided,
       {count_when('sla_breach_flag')} AS breaches,
       {pct(count_when('sla_breach_flag'), count_when(_DECIDED))} AS breach_rate_pct,
       {pct(count_when("status = 'denied'"), 'count(*)')} AS denial_rate_pct
FROM cur LEFT JOIN procedures p ON cur.procedure_code = p.procedure_code
GROUP BY 1, 2
"""

OUTCOME_DISTRIBUTION_SQL = f"""
WITH {CURRENT},
t AS (SELECT count(*) AS n,
             {count_when("status = 'approved'")} AS approved,
             {count_when("status = 'denied'")} AS denied,
             {count_when("status = 'pending'")} AS pending,
             {count_when('sla_breach_flag')} AS breached FROM cur)
SELECT 'approved' AS outcome, approved AS request_count, {pct('approved', 'n', 1)} AS share_pct FROM t
UNION ALL SELECT 'denied', denied, {pct('denied', 'n', 1)} FROM t
UNION ALL SELECT 'pending', pending, {pct('pending', 'n', 1)} FROM t
UNION ALL SELECT 'breached', breached, {pct('breached', 'n', 1)} FROM t
"""

STATUS_BREAKDOWN_SQL = f"""
SELECT status, count(*) AS request_count, {pct('count(*)', 'sum(count(*)) OVER ()', 1)} AS share_pct
FROM pa_requests GROUP BY status ORDER BY request_count DESC, status ASC NULLS LAST
"""

LOAD_CHECKS_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT payer_id) AS distinct_payers,
       count(DISTINCT procedure_code) AS distinct_procedures,
       {count_when('sla_breach_flag')} AS breach_count, {count_when('approaching_breach')} AS approaching_count
FROM pa_requests
"""

PROFILE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"[{', '.join(repr(c) for c in schema.fieldNames())}] AS column_names FROM {name}"
    for name, schema in sorted(SOURCES.items())
) + " ORDER BY table_name"


PAYER_BENCHMARK_GAP_SQL = f"""
WITH {CURRENT},
a AS (SELECT payer_id, count(*) AS decided_requests, {avg_hours('elapsed_hours')} AS actual_avg_hrs,
             {pct(count_when("status = 'denied'"), 'count(*)')} AS actual_denial_rate_pct
      FROM cur WHERE {_DECIDED} GROUP BY payer_id)
SELECT a.payer_id, {strip('p.payer_name')} AS payer_name, decided_requests,
       p.avg_response_hrs AS published_response_hrs, actual_avg_hrs,
       round(actual_avg_hrs - p.avg_response_hrs, 2) AS response_gap_hrs,
       round(p.base_denial_rate * 100, 2) AS published_denial_rate_pct, actual_denial_rate_pct,
       round(actual_denial_rate_pct - round(p.base_denial_rate * 100, 2), 2) AS denial_gap_pct
FROM a LEFT JOIN payers p ON a.payer_id = p.payer_id
"""

URGENCY_COMPLIANCE_SQL = f"""
WITH {CURRENT}
SELECT CASE WHEN is_urgent THEN 'Expedited' ELSE 'Standard' END AS urgency_type, count(*) AS total_decided,
       {count_when('sla_breach_flag = false')} AS within_sla, {count_when('sla_breach_flag')} AS breached_sla,
       {pct(count_when('sla_breach_flag = false'), 'count(*)')} AS sla_compliance_pct,
       {avg_hours('elapsed_hours')} AS avg_elapsed_hrs
FROM cur WHERE {_DECIDED} GROUP BY 1
"""

PROVIDER_SUMMARY_SQL = f"""
WITH {CURRENT},
a AS (SELECT provider_npi, count(*) AS total_requests, {count_when("status = 'denied'")} AS total_denied,
             {count_when(_DECIDED)} AS decided, {count_when('sla_breach_flag')} AS total_sla_breaches
      FROM cur GROUP BY provider_npi)
SELECT a.provider_npi, {strip('p.provider_name')} AS provider_name, {strip('p.specialty')} AS provider_specialty,
       {strip('p.organization')} AS organization, total_requests, total_denied,
       {pct('total_denied', 'total_requests')} AS denial_rate_pct, decided, total_sla_breaches,
       {pct('total_sla_breaches', 'decided')} AS sla_breach_rate_pct
FROM a LEFT JOIN providers p ON a.provider_npi = p.provider_npi
"""

PENDING_AGING_BUCKETS_SQL = f"""
WITH {CURRENT},
p AS (SELECT payer_id, sla_limit_hours - days_pending AS h FROM cur WHERE status = 'pending')
SELECT payer_id,
       CASE WHEN h IS NULL THEN 'unknown' WHEN h <= 0 THEN 'overdue' WHEN h <= 12 THEN '0-12h'
            WHEN h <= 24 THEN '12-24h' WHEN h <= 48 THEN '24-48h' ELSE 'over 48h' END AS aging_band,
       CAST(CASE WHEN h IS NULL THEN 6 WHEN h <= 0 THEN 1 WHEN h <= 12 THEN 2 WHEN h <= 24 THEN 3
            WHEN h <= 48 THEN 4 ELSE 5 END AS INTEGER) AS band_order,
       count(*) AS pending_count
FROM p GROUP BY ALL
"""
