"""Physical plan checks: broadcast star join, pruned scans, no Python in the plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from priorsight.plans import marts, monitor, reports


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_enrichment_broadcasts_dimensions(spark, sf_small):
    plan = _plan(marts.run_enrich_requests(spark, sf_small))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_no_python_in_query_plans(spark, sf_small):
    for job in (marts.run_payer_summary, marts.run_sla_watchlist, monitor.run_headline_kpis, reports.run_denial_reason_mix):
        plan = _plan(job(spark, sf_small))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_latest_snapshot_uses_partial_aggregation(spark, sf_small):
    plan = _plan(marts.run_weekly_compliance(spark, sf_small))
    assert "partial_max" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(monitor.run_headline_kpis(spark, sf_small))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "denial_reason_text" not in read_schema and "patient_id" not in read_schema
