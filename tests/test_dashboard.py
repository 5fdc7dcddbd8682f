"""Dashboard charts and watchlist filters on small hand-made rows."""

from collections import Counter

from priorsight.operators.dashboard import dashboard_charts
from tests.rows import procedures_df, request, requests_df


def test_charts_of_single_payers_add_up_to_the_unfiltered_ones(spark):
    pending = {"status": "pending", "elapsed_hours": None}
    denied = {"status": "denied", "denial_reason_code": "MISSING_DOCS"}
    rows = [request("a", **pending), request("b", payer_id="PAY002", **pending), request("c", payer_id=None, is_urgent=True, **pending)]
    rows += [request("d", **denied), request("e", payer_id="PAY002", procedure_code="none", **denied), request("f", payer_id=None, **denied)]
    charts = dashboard_charts(requests_df(spark, rows), procedures_df(spark))
    got = {tuple(r)[:-1]: r.value for r in charts.collect()}
    assert {k[0] for k in got} == {None, "PAY001", "PAY002"} and len(got) == charts.count()
    sums = Counter()
    for (chosen, chart, *_), value in got.items():
        if chart in ("pending_urgency", "denial_reasons"):
            sums[chart, chosen is None] += value
    assert sums == {(c, whole): 3 if whole else 2 for c in ("pending_urgency", "denial_reasons") for whole in (True, False)}
    assert got["PAY002", "specialty_denials", None, None, None] == 100.0
    assert got[None, "specialty_denials", None, "Orthopedics", None] == 40.0


def test_the_feed_is_read_once(spark):
    charts = dashboard_charts(requests_df(spark, [request("a")]), procedures_df(spark))
    assert charts._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1
