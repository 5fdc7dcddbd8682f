"""Reports on how requests develop, on small hand-made rows."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from priorsight.operators import reports, trends


def day(n: int) -> datetime:
    return datetime(2026, 1, n, tzinfo=timezone.utc)


def test_a_returning_status_opens_a_new_period(spark):
    rows = [("r", day(4), "pending"), ("r", day(1), "pending"), ("r", day(2), None), ("r", day(3), None), ("r", day(1), "pending")]
    history = trends.request_status_history(spark.createDataFrame(rows, "request_id string, created_at timestamp, status string"))
    got = [(r.status, r.snapshots, r.is_current) for r in history.orderBy("valid_from").collect()]
    assert got == [("pending", 1, False), (None, 2, False), ("pending", 1, True)]


def test_a_request_is_never_its_own_resubmission(spark):
    schema = (
        "request_id string, patient_id string, procedure_code string, status string, denial_reason_code string, "
        "submitted_at timestamp, decided_at timestamp"
    )
    rows = [
        ("a", "p", "x", "denied", "R", day(5), day(4)),  # decided before it was submitted
        ("b", "p", "x", "approved", None, day(6), day(7)),
        ("c", "q", "x", "denied", "R", day(1), day(2)),
        ("d", "q", "x", "denied", "S", day(2), None),  # filed at the instant of the denial
    ]
    got = {r.denial_reason_code: r[1:] for r in trends.resubmission_outcomes(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"R": (2, 2, 1, 1, 1.0), "S": (1, 0, 0, 0, None)}


def test_decision_times_count_pending_requests_until_their_age(spark):
    schema = "payer_id string, status string, is_urgent boolean, elapsed_hours double, days_pending double"
    rows = [("p", "approved", False, 1.0, None), ("p", "denied", False, 3.0, None), ("p", "pending", False, None, 2.0)]
    rows += [("p", None, False, 9.0, 9.0), ("p", "approved", False, None, None), ("p", "withdrawn", True, 5.0, None)]
    curve = trends.decision_time_curve(spark.createDataFrame(rows, schema)).collect()
    got = {(r.urgency_type, r.hours): (r.at_risk, r.decided, round(r.undecided_share, 9)) for r in curve}
    assert got == {("Standard", 1.0): (3, 1, 0.666666667), ("Standard", 3.0): (1, 1, 0.0), ("Expedited", 5.0): (1, 1, 0.0)}


def test_expected_denials_follow_the_mix_of_procedures(spark):
    schema = "payer_id string, procedure_code string, is_urgent boolean, status string"
    rows = [("a", "x", False, "denied"), ("b", "x", False, "approved"), ("b", "x", False, "approved"), ("b", "x", True, "pending")]
    rows += [("a", None, False, "denied"), (None, None, False, "approved"), ("c", "y", False, "approved")]
    got = {r.payer_id: r[1:] for r in trends.payer_adjusted_denials(spark.createDataFrame(rows, schema)).collect()}
    want = {"a": (2, 2, 5 / 6, 2.4), "b": (2, 0, 2 / 3, 0.0), None: (1, 0, 0.5, 0.0), "c": (1, 0, 0.0, None)}
    assert got == {payer: pytest.approx(figures) for payer, figures in want.items()}


def test_load_summaries_add_up(spark):
    rows = [(day(d), f"PAT{n % 700}", None if d == 1 else f"NPI{n % 30}") for d, size in ((1, 500), (2, 900), (3, 20)) for n in range(size)]
    raw = spark.createDataFrame(rows * 2, "created_at timestamp, patient_id string, provider_npi string")
    # One summary per load, made apart from the others.
    summaries = [reports.load_summaries(raw.where(F.dayofmonth("created_at") == d)) for d in (3, 1, 2)]
    got = reports.load_counts(summaries[0].union(summaries[1]).union(summaries[2])).orderBy("load_date").collect()
    assert [r.row_count for r in got] == [1000, 1800, 40]
    exact = [(500, 500, 0), (700, 700, 30), (20, 700, 30)]
    assert all(abs(a - b) <= max(2, 0.05 * b) for r, want in zip(got, exact, strict=True) for a, b in zip(r[2:], want, strict=True))
