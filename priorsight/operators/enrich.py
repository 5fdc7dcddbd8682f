"""The enriched fact: current requests joined to their dimensions plus SLA fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorsight.functions.exprs import (
    PENDING,
    dow_sunday0,
    month_start,
    urgency_type,
    week_start,
)
from priorsight.operators.joins import left_join_dim
from priorsight.operators.staging import (
    normalize_request_status,
    payer_attributes,
    procedure_attributes,
    provider_attributes,
)
from priorsight.sources.schemas import REQUEST_COLUMNS

DIMENSION_COLUMNS = [
    "payer_name",
    "payer_avg_response_hrs",
    "payer_base_denial_rate",
    "procedure_description",
    "procedure_specialty",
    "high_denial_flag",
    "provider_name",
    "provider_specialty",
    "provider_state",
    "organization",
]
DERIVED_COLUMNS = [
    "submission_week",
    "submission_month",
    "submission_dow",
    "urgency_type",
    "sla_status",
    "hours_until_breach",
]
ENRICHED_COLUMNS = [*REQUEST_COLUMNS, *DIMENSION_COLUMNS, *DERIVED_COLUMNS]


def sla_status() -> F.Column:
    """First match wins; a NULL comparison never matches."""
    pending = F.col("status") == PENDING
    return (
        F.when(pending & (F.col("days_pending") >= F.col("sla_limit_hours")), "Breached")
        .when(pending & F.col("approaching_breach"), "At Risk")
        .when(pending, "On Track")
        .when(F.col("sla_breach_flag"), "Breached")
        .otherwise("Within SLA")
    )


def hours_until_breach() -> F.Column:
    """Hours left before a pending request breaches (negative when overdue)."""
    return F.when(F.col("status") == PENDING, F.col("sla_limit_hours") - F.col("days_pending"))


def with_sla_fields(requests: DataFrame) -> DataFrame:
    """Add calendar, urgency and SLA status fields to status-normalised requests."""
    return requests.withColumns(
        {
            "submission_week": week_start("submitted_at"),
            "submission_month": month_start("submitted_at"),
            "submission_dow": dow_sunday0("submitted_at"),
            "urgency_type": urgency_type("is_urgent"),
            "sla_status": sla_status(),
            "hours_until_breach": hours_until_breach(),
        }
    )


def enrich_requests(
    current: DataFrame, payers: DataFrame, procedures: DataFrame, providers: DataFrame
) -> DataFrame:
    """Star join of current requests to raw payer, procedure and provider tables.

    Unmatched keys keep their request row with NULL attributes.  Dimension
    sides are broadcast only after their size is checked.  Request columns that
    ``current`` leaves out stay out, unless SLA fields are derived from them.
    """
    payer_dim = payer_attributes(payers).withColumnsRenamed(
        {"avg_response_hrs": "payer_avg_response_hrs", "base_denial_rate": "payer_base_denial_rate"}
    )
    procedure_dim = procedure_attributes(procedures).withColumnRenamed("specialty", "procedure_specialty")
    provider_dim = provider_attributes(providers)
    fact = normalize_request_status(current.select(*[c for c in REQUEST_COLUMNS if c in current.columns]))
    joined = left_join_dim(fact, payer_dim, "payer_id")
    joined = left_join_dim(joined, procedure_dim, "procedure_code")
    joined = left_join_dim(joined, provider_dim, "provider_npi")
    enriched = with_sla_fields(joined)
    return enriched.select(*[c for c in ENRICHED_COLUMNS if c in enriched.columns])
