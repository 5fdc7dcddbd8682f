"""Marts kept current load by load: only changed months are written, and nothing differs from a rebuild."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest

from priorsight.operators.public import public_outcomes
from priorsight.plans.inputs import table
from tests.compare import normalized_rows, spark_rows
from tests.rows import UTC, procedures_df, request, requests_df


def _rows(df):
    return normalized_rows(spark_rows(df))


def _at(month: int, day: int) -> datetime:
    return datetime(2026, month, day, tzinfo=UTC)


def test_public_figures_stand_for_enough_patients(spark):
    def some(status, patients, **values):
        return [request(f"{status}{values}{n}", status=status, patient_id=f"P{n % patients}", **values) for n in range(12)]

    rows = some("approved", 11) + some("denied", 10) + some("approved", 12, payer_id="PAY002") + some("denied", 1, payer_id=None)
    found = {r.payer_id: (r.approved, r.denied) for r in public_outcomes(requests_df(spark, rows), procedures_df(spark)).collect()}
    assert found == {"PAY001": (12, None), "PAY002": (12, 0), None: (0, None)}
