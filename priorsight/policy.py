"""Business constants of the SLA and advice rules, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# The as-of clock of the sample extracts: snapshot ages are measured against
# this instant unless a caller passes another one.
DEFAULT_AS_OF = datetime(2026, 3, 30, 0, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class SlaPolicy:
    """Deadlines, warning window, verdict bands and scoring fallbacks."""

    standard_limit_hours: int = 72
    expedited_limit_hours: int = 24
    warning_hours: int = 12
    likely_band: float = 0.70
    borderline_band: float = 0.47
    slow_payer_hours: float = 72.0
    load_full_scale_hours: float = 150.0
    fallback_response_hrs: float = 72.0
    fallback_denial_rate: float = 0.20
    fallback_specialty: str = "Primary Care"


POLICY = SlaPolicy()
