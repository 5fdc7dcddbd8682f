"""Jobs for staging the sources and for the SLA clock."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from priorsight.operators import sla, staging
from priorsight.plans.inputs import current, table
from priorsight.plans.sqltext import CURRENT, NORM_STATUS, strip
from priorsight.policy import DEFAULT_AS_OF

# Load stamp used when a job is not given one: the data's as-of clock,
# which keeps reruns of the sample jobs byte-for-byte repeatable.
DEFAULT_LOADED_AT = DEFAULT_AS_OF


def run_stage_requests(spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Every raw request row with normalised status and the load stamp."""
    return staging.stage_requests(table(spark, data_dir, "pa_requests"), loaded_at)


def run_stage_payers(spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    return staging.stage_payers(table(spark, data_dir, "payers"), loaded_at)


def run_stage_procedures(spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    return staging.stage_procedures(table(spark, data_dir, "procedures"), loaded_at)


def run_stage_providers(spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    return staging.stage_providers(table(spark, data_dir, "providers"), loaded_at)


def run_decision_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision hours computed from timestamps beside the delivered value, per snapshot."""
    return sla.decision_latency(table(spark, data_dir, "pa_requests"))


def run_sla_clock_as_of(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """SLA limit, age, breach and approaching flags of current requests at ``as_of``."""
    cols = ["status", "is_urgent", "submitted_at", "elapsed_hours"]
    return sla.sla_clock(current(spark, data_dir, cols), as_of)


def run_sla_watchlist_as_of(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pending requests at risk or overdue at ``as_of``, recomputed from submission time."""
    cols = ["payer_id", "status", "is_urgent", "submitted_at"]
    return sla.sla_watchlist_as_of(current(spark, data_dir, cols), as_of)


_LOADED = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
_AS_OF_US = "epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00')"

STAGE_REQUESTS_SQL = f"SELECT * REPLACE ({NORM_STATUS} AS status), {_LOADED} AS loaded_at FROM pa_requests"
STAGE_PAYERS_SQL = (
    f"SELECT payer_id, {strip('payer_name')} AS payer_name, avg_response_hrs, base_denial_rate, "
    f"{_LOADED} AS loaded_at FROM payers"
)
STAGE_PROCEDURES_SQL = (
    f"SELECT procedure_code, {strip('description')} AS procedure_description, {strip('specialty')} AS specialty, "
    f"high_denial AS high_denial_flag, {_LOADED} AS loaded_at FROM procedures"
)
STAGE_PROVIDERS_SQL = (
    f"SELECT provider_npi, {strip('provider_name')} AS provider_name, {strip('specialty')} AS provider_specialty, "
    f"{strip('state')} AS provider_state, {strip('organization')} AS organization, {_LOADED} AS loaded_at FROM providers"
)

# Hours between two instants in microseconds, rounded half away from zero to 2 dp.
def _hours_2dp(micros: str) -> str:
    return f"(sign({micros}) * CAST((abs({micros}) * 200 + 3600000000) // 7200000000 AS DOUBLE) / 100)"


DECISION_LATENCY_SQL = f"""
SELECT DISTINCT request_id, created_at,
       {_hours_2dp('(epoch_us(decided_at) - epoch_us(submitted_at))')} AS computed_elapsed_hours,
       elapsed_hours AS delivered_elapsed_hours
FROM pa_requests
"""

def _age(as_of: str) -> str:
    return _hours_2dp(f"({as_of} - epoch_us(submitted_at))")


_AGE = _age(_AS_OF_US)

SLA_CLOCK_AS_OF_SQL = f"""
WITH {CURRENT}
SELECT request_id,
       CASE WHEN is_urgent THEN 24 ELSE 72 END AS sla_limit_hours,
       CASE WHEN status = 'pending' AND submitted_at IS NOT NULL THEN {_AGE} END AS age_hours,
       CASE WHEN status = 'pending' AND submitted_at IS NOT NULL THEN false
            WHEN status IS NOT NULL AND status <> 'pending' THEN elapsed_hours > CASE WHEN is_urgent THEN 24 ELSE 72 END
       END AS sla_breach_flag,
       CASE WHEN status = 'pending' AND submitted_at IS NOT NULL THEN {_AGE} >= CASE WHEN is_urgent THEN 12 ELSE 60 END
            WHEN status IS NOT NULL AND status <> 'pending' THEN false
       END AS approaching_breach
FROM cur
"""

_WATCHLIST = """
SELECT {clock} request_id, payer_id, sla_limit_hours, age_hours, sla_limit_hours - age_hours AS hours_until_breach,
       CASE WHEN age_hours >= sla_limit_hours THEN 'Breached' ELSE 'At Risk' END AS sla_status
FROM (SELECT *, CASE WHEN is_urgent THEN 24 ELSE 72 END AS sla_limit_hours, {age} AS age_hours
      FROM (SELECT * EXCLUDE (sla_limit_hours) FROM cur) {clocks}
      WHERE status = 'pending' AND submitted_at IS NOT NULL)
WHERE age_hours >= sla_limit_hours - 12
"""

SLA_WATCHLIST_AS_OF_SQL = f"WITH {CURRENT}" + _WATCHLIST.format(clock="", age=_AGE, clocks="")

#: The watchlist at the default clock and one and two days later.
SLA_WATCHLIST_CLOCKS_SQL = f"WITH {CURRENT}" + _WATCHLIST.format(
    clock="make_timestamptz(clock) AS as_of,",
    age=_age("clock"),
    clocks=f", (SELECT {_AS_OF_US} + n * 86400000000 AS clock FROM range(3) t(n))",
)
