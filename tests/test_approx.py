"""Approximate distinct counts stay within the stated tolerance of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from priorsight.operators.reports import approx_load_checks
from priorsight.sources.tables import read_table

COLUMNS = {
    "approx_patients": "patient_id",
    "approx_providers": "provider_npi",
    "approx_payers": "payer_id",
    "approx_procedures": "procedure_code",
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_estimates_within_tolerance(spark, folder):
    raw = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "pa_requests")
    got = approx_load_checks(raw).first()
    exact = raw.agg(F.count(F.lit(1)).alias("n"), *[F.count_distinct(c).alias(c) for c in COLUMNS.values()]).first()
    assert got.row_count == exact.n
    for name, column in COLUMNS.items():
        estimate, true = got[name], exact[column]
        allowed = 2 if true < 40 else 0.05 * true
        assert abs(estimate - true) <= allowed, (name, estimate, true)
        assert estimate <= got.row_count


def test_repeated_rows_do_not_change_estimates(spark, sf_small):
    raw = read_table(spark, sf_small, "pa_requests")
    assert approx_load_checks(raw).drop("row_count").first() == approx_load_checks(raw.union(raw)).drop("row_count").first()
