"""Declared schemas of the six raw sources.

Ids and codes are text on purpose: a procedure code such as ``00731`` must keep
its leading zero, which schema inference on CSV would destroy.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PA_REQUESTS = _schema(
    ("request_id", StringType()),
    ("patient_id", StringType()),
    ("provider_npi", StringType()),
    ("payer_id", StringType()),
    ("procedure_code", StringType()),
    ("submitted_at", TimestampType()),
    ("decided_at", TimestampType()),
    ("status", StringType()),
    ("is_urgent", BooleanType()),
    ("denial_reason_code", StringType()),
    ("denial_reason_text", StringType()),
    ("elapsed_hours", DoubleType()),
    ("sla_limit_hours", IntegerType()),
    ("sla_breach_flag", BooleanType()),
    ("approaching_breach", BooleanType()),
    ("days_pending", DoubleType()),
    ("auto_approve_score", DoubleType()),
    ("created_at", TimestampType()),
)

PAYERS = _schema(
    ("payer_id", StringType()),
    ("payer_name", StringType()),
    ("avg_response_hrs", DoubleType()),
    ("base_denial_rate", DoubleType()),
)

PROCEDURES = _schema(
    ("procedure_code", StringType()),
    ("description", StringType()),
    ("specialty", StringType()),
    ("high_denial", BooleanType()),
)

PROVIDERS = _schema(
    ("provider_npi", StringType()),
    ("provider_name", StringType()),
    ("specialty", StringType()),
    ("state", StringType()),
    ("organization", StringType()),
)

DENIAL_REASONS = _schema(
    ("reason_code", StringType()),
    ("reason_text", StringType()),
    ("reason_label", StringType()),
)

AUTH_CANDIDATES = _schema(
    ("request_id", StringType()),
    ("patient_id", StringType()),
    ("patient_name", StringType()),
    ("payer_id", StringType()),
    ("procedure_code", StringType()),
    ("is_urgent", BooleanType()),
    ("submitted_at", TimestampType()),
    ("clinical_notes", StringType()),
)

SOURCES: dict[str, StructType] = {
    "pa_requests": PA_REQUESTS,
    "payers": PAYERS,
    "procedures": PROCEDURES,
    "providers": PROVIDERS,
    "denial_reasons": DENIAL_REASONS,
    "auth_candidates": AUTH_CANDIDATES,
}

REQUEST_COLUMNS = PA_REQUESTS.fieldNames()
