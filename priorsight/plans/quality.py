"""Jobs for the data-quality rules over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from priorsight.operators import quality
from priorsight.plans.inputs import table
from priorsight.plans.sqltext import NORM_STATUS, count_when
from priorsight.session import job_dir
from priorsight.sources.storage import replace_table

_TABLES = ("pa_requests", "payers", "procedures", "providers")


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: table(spark, data_dir, name) for name in _TABLES}


def run_check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row in the feed and the dimensions."""
    return quality.check_unique_keys(_tables(spark, data_dir))


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the mandatory columns, zero counts included."""
    return quality.check_not_null(_tables(spark, data_dir))


def run_check_accepted_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised status values other than approved, denied and pending."""
    return quality.check_accepted_status(table(spark, data_dir, "pa_requests"))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer, procedure and provider references with no dimension row."""
    tables = _tables(spark, data_dir)
    return quality.check_foreign_keys(tables["pa_requests"], tables)


def run_check_pending_not_breached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending snapshots that carry a breach flag."""
    return quality.check_pending_not_breached(table(spark, data_dir, "pa_requests"))


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 18 declared rules evaluated, one row each (not stored)."""
    return quality.quality_report(_tables(spark, data_dir))


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 18 rules over the raw tables, store the report and return it."""
    out = job_dir(spark, data_dir, "quality_report")
    replace_table(quality.quality_report(_tables(spark, data_dir)), out)
    return spark.read.parquet(out).select(*quality.REPORT_COLUMNS)


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in quality.UNIQUE_KEYS
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {count_when(f'{c} IS NULL')} AS null_rows, "
    f"{count_when(f'{c} IS NULL')} = 0 AS passed FROM {t}"
    for t, c in quality.NOT_NULL
)

CHECK_ACCEPTED_STATUS_SQL = f"""
SELECT {NORM_STATUS} AS status_value, count(*) AS bad_rows FROM pa_requests
WHERE {NORM_STATUS} NOT IN ('approved', 'denied', 'pending')
GROUP BY 1
"""

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, r.{c} AS key_value, count(*) AS orphan_rows FROM pa_requests r "
    f"WHERE r.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {t} d WHERE d.{k} = r.{c}) GROUP BY r.{c}"
    for c, t, k in quality.RELATIONSHIPS
)

CHECK_PENDING_NOT_BREACHED_SQL = f"""
SELECT DISTINCT request_id, created_at, days_pending, sla_limit_hours FROM pa_requests
WHERE {NORM_STATUS} = 'pending' AND sla_breach_flag
"""


def _rule(rule: str, t: str, c: str, failures: str) -> str:
    return (
        f"SELECT '{rule}' AS rule, '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(({failures}) AS BIGINT) AS failures, ({failures}) = 0 AS passed"
    )


QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        *[
            _rule("unique", t, k, f"SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)")
            for t, k in quality.UNIQUE_KEYS
        ],
        *[_rule("not_null", t, c, f"SELECT count(*) FROM {t} WHERE {c} IS NULL") for t, c in quality.NOT_NULL],
        _rule(
            "accepted_values",
            "pa_requests",
            "status",
            f"SELECT count(*) FROM pa_requests WHERE {NORM_STATUS} NOT IN ('approved', 'denied', 'pending')",
        ),
        *[
            _rule(
                "relationships",
                "pa_requests",
                c,
                f"SELECT count(*) FROM pa_requests r WHERE r.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {t} d WHERE d.{k} = r.{c})",
            )
            for c, t, k in quality.RELATIONSHIPS
        ],
        _rule(
            "pending_not_breached",
            "pa_requests",
            "sla_breach_flag",
            f"SELECT count(*) FROM pa_requests WHERE {NORM_STATUS} = 'pending' AND sla_breach_flag",
        ),
    ]
)
