"""Jobs that look ahead: breach risk of pending requests and drift of new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from priorsight.ml.features import payer_lookup, procedure_lookup
from priorsight.operators import outlook
from priorsight.plans.inputs import current, table
from priorsight.plans.ml import training
from priorsight.plans.sqltext import CURRENT, strip


def run_pending_breach_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pending requests will probably be answered too late?"""
    columns = ["request_id", "payer_id", "status", "is_urgent", "elapsed_hours", "days_pending", "sla_limit_hours"]
    return outlook.pending_breach_risk(current(spark, data_dir, columns))


def run_candidate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do new requests still look like those that the approval model learnt from?"""
    candidates = table(spark, data_dir, "auth_candidates").select("payer_id", "procedure_code", "is_urgent", "submitted_at")
    payers, procedures = payer_lookup(table(spark, data_dir, "payers")), procedure_lookup(table(spark, data_dir, "procedures"))
    return outlook.candidate_drift(training(spark, data_dir), candidates, payers, procedures)


PENDING_BREACH_RISK_SQL = f"""
WITH {CURRENT},
p AS (SELECT * FROM cur WHERE status = 'pending'),
d AS (SELECT payer_id, is_urgent, elapsed_hours AS took FROM cur WHERE status <> 'pending')
SELECT request_id, any_value(p.payer_id) AS payer_id, count(took) AS comparables,
       CASE WHEN any_value(days_pending) >= any_value(sla_limit_hours) THEN 1.0::DOUBLE
            WHEN count(took) > 0 THEN count(CASE WHEN took > sla_limit_hours THEN 1 END)::DOUBLE / count(took) END AS breach_risk
FROM p LEFT JOIN d ON d.payer_id = p.payer_id AND d.is_urgent = p.is_urgent AND took > days_pending
GROUP BY request_id
"""

_DRIFT_VALUES = " UNION ALL ".join(
    f"SELECT side, '{name}' AS feature, CAST({value} AS VARCHAR) AS value FROM r"
    for name, value in {name: name for name in outlook.DRIFT_FEATURES[:7]}.items()
    | {
        "hour_of_day": "hour(at_utc)",
        "day_of_week": "isodow(at_utc) - 1",
        "is_weekend": "isodow(at_utc) >= 6",
    }.items()
)

CANDIDATE_DRIFT_SQL = f"""
WITH {CURRENT},
s AS (SELECT 0 AS side, payer_id, procedure_code, is_urgent, submitted_at FROM cur WHERE status IN ('approved', 'denied')
      UNION ALL SELECT 1, payer_id, procedure_code, is_urgent, submitted_at FROM auth_candidates),
r AS (SELECT s.*, {strip('specialty')} AS specialty, high_denial, avg_response_hrs, base_denial_rate,
             submitted_at AT TIME ZONE 'UTC' AS at_utc
      FROM s LEFT JOIN payers USING (payer_id) LEFT JOIN procedures USING (procedure_code)),
v AS ({_DRIFT_VALUES}),
c AS (SELECT feature, value, count(CASE WHEN side = 0 THEN 1 END) AS a, count(CASE WHEN side = 1 THEN 1 END) AS b FROM v GROUP BY 1, 2),
t AS (SELECT *, sum(a) OVER (PARTITION BY feature) AS na, sum(b) OVER (PARTITION BY feature) AS nb FROM c)
SELECT feature, sum(abs(a * nb - b * na))::DOUBLE / (2 * any_value(na) * any_value(nb))::DOUBLE AS distance, sum(CASE WHEN a = 0 THEN b ELSE 0 END) / any_value(nb) AS unseen_share
FROM t GROUP BY feature
"""
