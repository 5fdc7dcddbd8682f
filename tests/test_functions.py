"""Exact rounding, status cleaning and UTC calendar expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from priorsight.functions import exprs


def test_ratio_half_up_is_exact_on_ties_and_signs(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2785, 6144), (1, 3), (0, 5), (1, 0)], "n long, d long")
    out = df.select(exprs.ratio_half_up(F.col("n"), F.col("d"), 2).alias("r")).collect()
    assert [r.r for r in out] == [0.13, -0.13, 0.45, 0.33, 0.0, None]


def test_percentages_match_published_examples(spark):
    # Formula examples: 2785/6144, 4580/5663, 854/1268 and 380/1268.
    df = spark.createDataFrame([(2785, 6144), (4580, 5663), (854, 1268), (380, 1268)], "n long, d long")
    out = [r.p for r in df.select(exprs.pct_half_up(F.col("n"), F.col("d")).alias("p")).collect()]
    assert out == [45.33, 80.88, 67.35, 29.97]


def test_average_hours_from_hundredths(spark):
    df = spark.createDataFrame([(1.01,), (1.0,), (None,)], "h double")
    agg = df.agg(F.sum(exprs.hundredths("h")).alias("s"), F.count("h").alias("n"))
    assert agg.select(exprs.avg_hours_half_up(F.col("s"), F.col("n"), 2)).first()[0] == 1.01


def test_status_normalisation_strips_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([(" Approved\t",), ("DENIED ",), (None,), ("in_review",)], "s string")
    assert [r[0] for r in df.select(exprs.normalized_status("s")).collect()] == ["approved", "denied", None, "in_review"]


def test_sunday_calendar_fields_follow_both_weekday_conventions(spark):
    sunday = datetime(2026, 1, 4, 23, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([(sunday,)], "ts timestamp")
    row = df.select(
        exprs.week_start("ts").alias("week"),
        exprs.month_start("ts").alias("month"),
        exprs.dow_sunday0("ts").alias("dow"),
        exprs.weekday_monday0("ts").alias("wd"),
        exprs.hour_of_day("ts").alias("hour"),
    ).first()
    assert str(row.week) == "2025-12-29"
    assert str(row.month) == "2026-01-01"
    assert (row.dow, row.wd, row.hour) == (0, 6, 23)


def test_calendar_ignores_session_time_zone(spark):
    ts = datetime(2026, 3, 1, 1, 0, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = df.select(exprs.week_start("ts"), exprs.hour_of_day("ts")).first()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(exprs.week_start("ts"), exprs.hour_of_day("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
