"""Builders for small hand-made input tables (all values made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from priorsight.sources import schemas

UTC = timezone.utc
AS_OF = datetime(2026, 3, 30, tzinfo=UTC)


def request(request_id: str, **values):
    """One pa_requests row; unspecified columns take plain, valid defaults."""
    row = {
        "request_id": request_id,
        "patient_id": "PAT000000001",
        "provider_npi": "NPI0000000001",
        "payer_id": "PAY001",
        "procedure_code": "00731",
        "submitted_at": AS_OF - timedelta(days=20),
        "decided_at": None,
        "status": "approved",
        "is_urgent": False,
        "denial_reason_code": None,
        "denial_reason_text": None,
        "elapsed_hours": 10.0,
        "sla_limit_hours": 72,
        "sla_breach_flag": False,
        "approaching_breach": False,
        "days_pending": None,
        "auto_approve_score": 0.5,
        "created_at": AS_OF - timedelta(days=1),
    }
    row.update(values)
    return tuple(row[c] for c in schemas.REQUEST_COLUMNS)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PA_REQUESTS)


def payers_df(spark, rows=None):
    rows = rows or [("PAY001", " Acme Care ", 80.0, 0.2), ("PAY002", "Beta Health", 40.0, 0.1)]
    return spark.createDataFrame(rows, schemas.PAYERS)


def procedures_df(spark, rows=None):
    rows = rows or [("00731", " Knee scope", "Orthopedics ", True), ("J0135", "Injection", "Rheumatology", False)]
    return spark.createDataFrame(rows, schemas.PROCEDURES)


def providers_df(spark, rows=None):
    rows = rows or [("NPI0000000001", "Dr. Ana Núñez ", "Orthopedics", "TX", "Group, West")]
    return spark.createDataFrame(rows, schemas.PROVIDERS)
