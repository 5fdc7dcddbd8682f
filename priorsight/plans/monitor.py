"""Jobs behind the SLA monitor: headline figures, watchlist views and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from priorsight.operators import dashboard, monitor
from priorsight.plans.inputs import current, table
from priorsight.plans.marts import SLA_WATCHLIST_SQL, run_payer_summary, run_procedure_summary, run_sla_watchlist
from priorsight.plans.sqltext import CURRENT, MONTH, WEEK, avg_hours, count_when, pct, strip


def run_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, average decision hours, denial rate, breaches and watchlist counts."""
    return monitor.headline_kpis(current(spark, data_dir, monitor.KPI_REQUEST_COLUMNS))


def run_dashboard_slice(spark: SparkSession, data_dir: str, payer_ids: Sequence[str] = ()) -> DataFrame:
    """Headline figures restricted to a set of payer ids (empty = all payers)."""
    return monitor.dashboard_slice(current(spark, data_dir, monitor.KPI_REQUEST_COLUMNS), payer_ids)


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_sla_watchlist(spark, data_dir)


def run_filter_watchlist(
    spark: SparkSession, data_dir: str, payer_names: Sequence[str] = (), urgency_types: Sequence[str] = ()
) -> DataFrame:
    """Watchlist rows for chosen payer names and urgency types, nine display columns."""
    return monitor.filter_watchlist(watchlist(spark, data_dir), payer_names, urgency_types)


def run_watch_alerts(
    spark: SparkSession, data_dir: str, payer_names: Sequence[str] = (), urgency_types: Sequence[str] = ()
) -> DataFrame:
    """Breached and at-risk counts of the filtered watchlist, and the all-clear flag."""
    return monitor.watch_alerts(run_filter_watchlist(spark, data_dir, payer_names, urgency_types))


def run_watch_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payer names on the watchlist, offered as filter choices."""
    return monitor.watch_payers(watchlist(spark, data_dir))


def run_payer_threshold_flags(
    spark: SparkSession, data_dir: str, threshold_hours: float = 72.0, full_scale_hours: float = 150.0
) -> DataFrame:
    """Payers whose average decision time is over the standard limit, with a load index."""
    return monitor.payer_threshold_flags(run_payer_summary(spark, data_dir), threshold_hours, full_scale_hours)


def run_top_denied_procedures(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k procedures with the highest denial rate."""
    return monitor.top_denied_procedures(run_procedure_summary(spark, data_dir), k)


def run_dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What do the eight dashboard charts show, unfiltered and for each payer alone?"""
    return dashboard.dashboard_charts(current(spark, data_dir, dashboard.CHART_REQUEST_COLUMNS), table(spark, data_dir, "procedures"))


def _kpi_sql(where: str = "TRUE") -> str:
    watch = "status = 'pending' AND (approaching_breach OR days_pending >= sla_limit_hours)"
    at_risk = f"{watch} AND NOT coalesce(days_pending >= sla_limit_hours, false) AND approaching_breach"
    breached = f"{watch} AND days_pending >= sla_limit_hours"
    return f"""
WITH {CURRENT}
SELECT count(*) AS total_requests,
       {avg_hours('elapsed_hours', 1)} AS avg_approval_hrs,
       {pct(count_when("status = 'denied'"), 'count(*)', 1)} AS denial_rate_pct,
       {count_when('sla_breach_flag')} AS total_breaches,
       {count_when(at_risk)} AS pending_at_risk,
       {count_when(breached)} AS pending_breached
FROM cur WHERE {where}
"""


HEADLINE_KPIS_SQL = _kpi_sql()
DASHBOARD_SLICE_SQL = HEADLINE_KPIS_SQL

FILTER_WATCHLIST_SQL = f"""
SELECT request_id, payer_name, procedure_description, urgency_type, sla_limit_hours, days_pending,
       hours_until_breach, sla_status, auto_approve_score
FROM ({SLA_WATCHLIST_SQL})
"""

WATCH_ALERTS_SQL = f"""
SELECT {count_when("sla_status = 'Breached'")} AS breached_count,
       {count_when("sla_status = 'At Risk'")} AS at_risk_count,
       {count_when("sla_status = 'Breached'")} + {count_when("sla_status = 'At Risk'")} = 0 AS all_clear
FROM ({SLA_WATCHLIST_SQL})
"""

WATCH_PAYERS_SQL = f"""
SELECT DISTINCT payer_name FROM ({SLA_WATCHLIST_SQL}) WHERE payer_name IS NOT NULL ORDER BY payer_name
"""

_DECIDED = "status IS NOT NULL AND status <> 'pending'"

PAYER_THRESHOLD_FLAGS_SQL = f"""
WITH {CURRENT},
agg AS (SELECT payer_id, {avg_hours('elapsed_hours', 2, _DECIDED)} AS avg_approval_hrs FROM cur GROUP BY payer_id)
SELECT agg.payer_id, {strip('p.payer_name')} AS payer_name, avg_approval_hrs,
       coalesce(avg_approval_hrs, 0) > 72 AS over_threshold,
       least(coalesce(avg_approval_hrs, 0) / 150.0, 1.0) AS load_index
FROM agg LEFT JOIN payers p ON agg.payer_id = p.payer_id
"""

TOP_DENIED_PROCEDURES_SQL = f"""
WITH {CURRENT},
agg AS (SELECT procedure_code, count(*) AS total_requests, {count_when("status = 'denied'")} AS total_denied,
               {pct(count_when("status = 'denied'"), 'count(*)')} AS denial_rate_pct
        FROM cur GROUP BY procedure_code)
SELECT CAST(row_number() OVER (ORDER BY denial_rate_pct DESC NULLS LAST, agg.procedure_code ASC NULLS LAST) AS INTEGER) AS rank,
       agg.procedure_code, {strip('p.description')} AS procedure_description, total_requests, total_denied, denial_rate_pct
FROM agg LEFT JOIN procedures p ON agg.procedure_code = p.procedure_code
ORDER BY rank LIMIT 15
"""


def _chart_sql(chart: str, value: str, where: str = "TRUE", payer: str = "", category: str = "", period: str = "") -> str:
    return f"""
SELECT payer_filter, '{chart}' AS chart, {payer or 'CAST(NULL AS VARCHAR)'} AS payer_id,
       {category or 'CAST(NULL AS VARCHAR)'} AS category, {period or 'CAST(NULL AS DATE)'} AS period, CAST({value} AS DOUBLE) AS value
FROM shown WHERE {where} GROUP BY ALL"""


_SHARE_DENIED = pct(count_when("status = 'denied'"), "count(*)")

DASHBOARD_CHARTS_SQL = f"""
WITH {CURRENT},
shown AS (SELECT f.payer_filter, cur.*, {strip('p.specialty')} AS specialty
          FROM cur LEFT JOIN procedures p ON cur.procedure_code = p.procedure_code,
               unnest(list_distinct([payer_id]) || [NULL]) AS f(payer_filter))
""" + " UNION ALL ".join(
    [
        _chart_sql("approval_time", avg_hours("elapsed_hours", 2, _DECIDED), payer="payer_id"),
        _chart_sql("breach_rate", pct(count_when("sla_breach_flag"), count_when(_DECIDED)), payer="payer_id"),
        _chart_sql(
            "denial_reasons", "count(*)", "status = 'denied' AND denial_reason_code IS NOT NULL", "payer_id", "denial_reason_code"
        ),
        _chart_sql("procedure_denials", _SHARE_DENIED, category="procedure_code"),
        _chart_sql("specialty_denials", _SHARE_DENIED, category="specialty"),
        _chart_sql("pending_urgency", "count(*)", "status = 'pending'", category="CASE WHEN is_urgent THEN 'Expedited' ELSE 'Standard' END"),
        _chart_sql("approval_trend", pct(count_when("status = 'approved'"), "count(*)"), _DECIDED, "payer_id", period=MONTH),
        _chart_sql("weekly_compliance", pct(count_when("sla_breach_flag = false"), "count(*)"), _DECIDED, period=WEEK),
    ]
)
