"""SLA status, watchlist membership and mart edge cases on hand-made rows."""

from __future__ import annotations

from datetime import timedelta

from priorsight.operators import marts
from priorsight.operators.current import current_requests
from priorsight.operators.enrich import enrich_requests
from priorsight.operators.staging import normalize_request_status
from tests.rows import AS_OF, payers_df, procedures_df, providers_df, request, requests_df

# status, urgent, hours, flag, approaching, expected status, hours until breach, on watchlist
TABLE = [
    ("approved", False, 72.00, False, False, "Within SLA", None, False),
    ("denied", False, 72.01, True, False, "Breached", None, False),
    ("approved", True, 24.01, True, False, "Breached", None, False),
    ("pending", False, 59.99, False, False, "On Track", 72 - 59.99, False),
    ("pending", False, 60.00, False, True, "At Risk", 12.0, True),
    ("pending", False, 72.00, False, True, "Breached", 0.0, True),
    ("pending", True, 12.00, False, True, "At Risk", 12.0, True),
    ("pending", True, 100.00, False, True, "Breached", -76.0, True),
]


def _rows():
    out = []
    for i, (status, urgent, hours, flag, approaching, *_rest) in enumerate(TABLE):
        pending = status == "pending"
        out.append(
            request(
                f"REQ{i:010d}",
                status=status,
                is_urgent=urgent,
                sla_limit_hours=24 if urgent else 72,
                elapsed_hours=None if pending else hours,
                days_pending=hours if pending else None,
                sla_breach_flag=flag,
                approaching_breach=approaching,
            )
        )
    return out


def _enriched(spark, rows):
    reqs = requests_df(spark, rows)
    return enrich_requests(current_requests(reqs), payers_df(spark), procedures_df(spark), providers_df(spark))


def test_sla_status_and_hours_until_breach(spark):
    got = {r.request_id: r for r in _enriched(spark, _rows()).collect()}
    for i, (*_, status, until, _watch) in enumerate(TABLE):
        row = got[f"REQ{i:010d}"]
        assert row.sla_status == status
        if until is None:
            assert row.hours_until_breach is None
        else:
            assert abs(row.hours_until_breach - until) < 1e-9


def test_watchlist_membership_and_statuses(spark):
    watch = marts.sla_watch(_enriched(spark, _rows())).collect()
    expected = {f"REQ{i:010d}" for i, row in enumerate(TABLE) if row[-1]}
    assert {r.request_id for r in watch} == expected
    assert {r.sla_status for r in watch} <= {"At Risk", "Breached"}
    hours = [r.hours_until_breach for r in watch]
    assert hours == sorted(hours)


def test_latest_snapshot_wins_and_copies_collapse(spark):
    old = request("REQ0000000001", status="pending", days_pending=5.0, elapsed_hours=None, created_at=AS_OF - timedelta(days=3))
    new = request("REQ0000000001", status="Denied ", created_at=AS_OF - timedelta(days=1))
    cur = current_requests(requests_df(spark, [new, old, new, new])).collect()
    assert len(cur) == 1 and cur[0].status == "Denied "


def test_payer_with_only_pending_rows(spark):
    rows = [request("REQ1", payer_id="PAY002", status="pending", elapsed_hours=None, days_pending=3.0)]
    reqs = normalize_request_status(current_requests(requests_df(spark, rows)))
    row = marts.payer_summary(reqs, payers_df(spark)).first()
    assert row.avg_approval_hrs is None and row.sla_breach_rate_pct is None
    assert row.denial_rate_pct == 0.0 and row.payer_name == "Beta Health"


def test_unknown_payer_keeps_row_with_null_attributes(spark):
    rows = [request("REQ1", payer_id="PAY999"), request("REQ2", payer_id=None)]
    enriched = _enriched(spark, rows).collect()
    assert len(enriched) == 2
    assert all(r.payer_name is None for r in enriched)


def test_top_reason_ties_go_to_smallest_code(spark):
    rows = [
        request("REQ1", status="denied", denial_reason_code="STEP_THERAPY"),
        request("REQ2", status="denied", denial_reason_code="MISSING_DOCS"),
        request("REQ3", status="approved", procedure_code="J0135"),
        request("REQ4", status="denied", denial_reason_code=None),
    ]
    reqs = normalize_request_status(current_requests(requests_df(spark, rows)))
    summary = {r.procedure_code: r for r in marts.procedure_summary(reqs, procedures_df(spark)).collect()}
    assert summary["00731"].top_denial_reason == "MISSING_DOCS"
    assert summary["J0135"].top_denial_reason is None
    assert summary["00731"].procedure_description == "Knee scope"


def test_weekly_compliance_null_flag_counts_in_neither(spark):
    rows = [
        request("REQ1", sla_breach_flag=None),
        request("REQ2", sla_breach_flag=True),
        request("REQ3", status="withdrawn"),
        request("REQ4", status="pending", elapsed_hours=None, days_pending=1.0),
    ]
    reqs = normalize_request_status(current_requests(requests_df(spark, rows)))
    row = marts.weekly_compliance(reqs).first()
    assert (row.total_decided, row.within_sla, row.breached_sla) == (3, 1, 1)


def test_aging_band_edges(spark):
    from priorsight.operators.reports import pending_aging_buckets

    ages = {"R0": 72.0, "R1": 60.0, "R2": 59.99, "R3": 24.0, "R4": 23.99, "R5": None, "R6": 80.0}
    rows = [request(rid, status="pending", elapsed_hours=None, days_pending=age) for rid, age in ages.items()]
    reqs = normalize_request_status(current_requests(requests_df(spark, rows)))
    got = {r.aging_band: r.pending_count for r in pending_aging_buckets(reqs).collect()}
    assert got == {"overdue": 2, "0-12h": 1, "12-24h": 1, "24-48h": 1, "over 48h": 1, "unknown": 1}
