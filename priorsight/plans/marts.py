"""Jobs for the enriched fact and the four published marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from priorsight.operators import marts
from priorsight.operators.enrich import ENRICHED_COLUMNS, enrich_requests
from priorsight.plans.inputs import current, table
from priorsight.plans.sqltext import CURRENT, MONTH, WEEK, avg_hours, count_when, pct, strip


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_requests(
        current(spark, data_dir),
        table(spark, data_dir, "payers"),
        table(spark, data_dir, "procedures"),
        table(spark, data_dir, "providers"),
    )


def run_enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current request with dimension attributes and SLA fields."""
    return enriched(spark, data_dir)


def run_payer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payer: outcomes, denial rate, decision hours, breaches; slowest first."""
    cols = ["payer_id", "status", "elapsed_hours", "sla_breach_flag", "approaching_breach"]
    return marts.payer_summary(current(spark, data_dir, cols), table(spark, data_dir, "payers"))


def run_procedure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure: requests, denials, rate, hours, breaches and top reason."""
    cols = ["procedure_code", "status", "elapsed_hours", "sla_breach_flag", "denial_reason_code"]
    return marts.procedure_summary(current(spark, data_dir, cols), table(spark, data_dir, "procedures"))


def run_weekly_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission week: decided requests, compliance, hours, denial rate."""
    cols = ["submitted_at", "status", "elapsed_hours", "sla_breach_flag"]
    return marts.weekly_compliance(current(spark, data_dir, cols))


def run_sla_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending requests within 12 hours of their limit or past it."""
    dimensions = [table(spark, data_dir, name) for name in ("payers", "procedures", "providers")]
    return marts.sla_watch(enrich_requests(current(spark, data_dir, marts.WATCH_REQUEST_COLUMNS), *dimensions))


def run_top_denial_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent denial reason per procedure and its count."""
    cols = ["procedure_code", "denial_reason_code"]
    return marts.top_denial_reason(current(spark, data_dir, cols))


ENRICHED_SQL = f"""
WITH {CURRENT},
pay AS (SELECT payer_id, {strip('payer_name')} AS payer_name, avg_response_hrs AS payer_avg_response_hrs,
               base_denial_rate AS payer_base_denial_rate FROM payers),
proc AS (SELECT procedure_code, {strip('description')} AS procedure_description,
                {strip('specialty')} AS procedure_specialty, high_denial AS high_denial_flag FROM procedures),
prov AS (SELECT provider_npi, {strip('provider_name')} AS provider_name, {strip('specialty')} AS provider_specialty,
                {strip('state')} AS provider_state, {strip('organization')} AS organization FROM providers)
SELECT cur.*, pay.* EXCLUDE (payer_id), proc.* EXCLUDE (procedure_code), prov.* EXCLUDE (provider_npi),
       {WEEK} AS submission_week, {MONTH} AS submission_month,
       CAST(dayofweek(submitted_at AT TIME ZONE 'UTC') AS INTEGER) AS submission_dow,
       CASE WHEN is_urgent THEN 'Expedited' ELSE 'Standard' END AS urgency_type,
       CASE WHEN status = 'pending' AND days_pending >= sla_limit_hours THEN 'Breached'
            WHEN status = 'pending' AND approaching_breach THEN 'At Risk'
            WHEN status = 'pending' THEN 'On Track'
            WHEN sla_breach_flag THEN 'Breached'
            ELSE 'Within SLA' END AS sla_status,
       CASE WHEN status = 'pending' THEN sla_limit_hours - days_pending END AS hours_until_breach
FROM cur
LEFT JOIN pay USING (payer_id)
LEFT JOIN proc USING (procedure_code)
LEFT JOIN prov USING (provider_npi)
"""

ENRICH_REQUESTS_SQL = f"SELECT {', '.join(ENRICHED_COLUMNS)} FROM ({ENRICHED_SQL})"

_DECIDED = "status IS NOT NULL AND status <> 'pending'"

PAYER_SUMMARY_SQL = f"""
WITH {CURRENT},
agg AS (
  SELECT payer_id,
         count(*) AS total_requests,
         {count_when("status = 'approved'")} AS total_approved,
         {count_when("status = 'denied'")} AS total_denied,
         {count_when("status = 'pending'")} AS total_pending,
         {pct(count_when("status = 'denied'"), 'count(*)')} AS denial_rate_pct,
         {avg_hours('elapsed_hours', 2, _DECIDED)} AS avg_approval_hrs,
         round(min(CASE WHEN {_DECIDED} THEN elapsed_hours END), 2) AS min_approval_hrs,
         round(max(CASE WHEN {_DECIDED} THEN elapsed_hours END), 2) AS max_approval_hrs,
         {count_when('sla_breach_flag')} AS total_sla_breaches,
         {pct(count_when('sla_breach_flag'), count_when(_DECIDED))} AS sla_breach_rate_pct,
         {count_when('approaching_breach')} AS requests_approaching_breach
  FROM cur GROUP BY payer_id
)
SELECT agg.payer_id, {strip('p.payer_name')} AS payer_name, p.avg_response_hrs AS payer_avg_response_hrs,
       p.base_denial_rate AS payer_base_denial_rate,
       total_requests, total_approved, total_denied, total_pending, denial_rate_pct,
       avg_approval_hrs, min_approval_hrs, max_approval_hrs, total_sla_breaches,
       sla_breach_rate_pct, requests_approaching_breach
FROM agg LEFT JOIN payers p ON agg.payer_id = p.payer_id
ORDER BY avg_approval_hrs DESC NULLS LAST, agg.payer_id
"""

TOP_DENIAL_REASON_SQL = f"""
WITH {CURRENT},
c AS (SELECT procedure_code, denial_reason_code, count(*) AS n FROM cur
      WHERE denial_reason_code IS NOT NULL GROUP BY ALL)
SELECT procedure_code, denial_reason_code AS top_denial_reason, n AS reason_count
FROM c
QUALIFY row_number() OVER (PARTITION BY procedure_code ORDER BY n DESC, denial_reason_code) = 1
"""

PROCEDURE_SUMMARY_SQL = f"""
WITH {CURRENT},
agg AS (
  SELECT procedure_code,
         count(*) AS total_requests,
         {count_when("status = 'denied'")} AS total_denied,
         {pct(count_when("status = 'denied'"), 'count(*)')} AS denial_rate_pct,
         {avg_hours('elapsed_hours', 2, _DECIDED)} AS avg_approval_hrs,
         {count_when('sla_breach_flag')} AS total_sla_breaches
  FROM cur GROUP BY procedure_code
),
c AS (SELECT procedure_code, denial_reason_code, count(*) AS n FROM cur
      WHERE denial_reason_code IS NOT NULL GROUP BY ALL),
top AS (SELECT procedure_code, denial_reason_code FROM c
        QUALIFY row_number() OVER (PARTITION BY procedure_code ORDER BY n DESC, denial_reason_code) = 1)
SELECT agg.procedure_code, {strip('p.description')} AS procedure_description,
       {strip('p.specialty')} AS procedure_specialty, p.high_denial AS high_denial_flag,
       total_requests, total_denied, denial_rate_pct, avg_approval_hrs, total_sla_breaches,
       top.denial_reason_code AS top_denial_reason
FROM agg
LEFT JOIN top ON agg.procedure_code IS NOT DISTINCT FROM top.procedure_code
LEFT JOIN procedures p ON agg.procedure_code = p.procedure_code
ORDER BY denial_rate_pct DESC NULLS LAST, agg.procedure_code
"""

WEEKLY_COMPLIANCE_SQL = f"""
WITH {CURRENT}
SELECT {WEEK} AS submission_week,
       count(*) AS total_decided,
       {count_when('sla_breach_flag = false')} AS within_sla,
       {count_when('sla_breach_flag')} AS breached_sla,
       {pct(count_when('sla_breach_flag = false'), 'count(*)')} AS sla_compliance_pct,
       {avg_hours('elapsed_hours')} AS avg_elapsed_hrs,
       {count_when("status = 'denied'")} AS total_denied,
       {pct(count_when("status = 'denied'"), 'count(*)')} AS denial_rate_pct
FROM cur WHERE {_DECIDED}
GROUP BY 1 ORDER BY 1
"""

SLA_WATCHLIST_SQL = f"""
SELECT {', '.join(marts.WATCHLIST_COLUMNS)} FROM ({ENRICHED_SQL})
WHERE status = 'pending' AND (approaching_breach OR days_pending >= sla_limit_hours)
ORDER BY hours_until_breach ASC NULLS LAST, days_pending DESC, request_id
"""
