"""Small builders for the plain-SQL statements of what each job returns.

The statements are written for an engine with ``QUALIFY``, ``//`` integer
division and ``trim(text, characters)``, over views named after the sources.
"""

from __future__ import annotations

# Status normalisation: strip space, tab and no-break space, then lower-case.
NORM_STATUS = "lower(trim(status, ' ' || chr(9) || chr(160)))"


def strip(column: str) -> str:
    return f"trim({column}, ' ' || chr(9) || chr(160))"


CURRENT = f"""cur AS (
  SELECT * REPLACE ({NORM_STATUS} AS status)
  FROM pa_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC) = 1
)"""

UTC = "(submitted_at AT TIME ZONE 'UTC')"
WEEK = f"CAST(date_trunc('week', {UTC}) AS DATE)"
MONTH = f"CAST(date_trunc('month', {UTC}) AS DATE)"


def ratio(num: str, den: str, digits: int) -> str:
    """num/den rounded half away from zero, exact for integers; NULL when den = 0."""
    scale = 10**digits
    return (
        f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN NULL ELSE "
        f"sign({num}) * CAST(((abs({num}) * {2 * scale} + ({den})) // (2 * ({den}))) AS DOUBLE) / {scale} END)"
    )


def pct(num: str, den: str, digits: int = 2) -> str:
    return ratio(f"(100 * ({num}))", den, digits)


def avg_hours(column: str, digits: int = 2, where: str = "TRUE") -> str:
    """Average of a 2-dp hours column, rounded half up, from summed hundredths."""
    s = f"sum(CASE WHEN {where} THEN CAST(round({column} * 100) AS BIGINT) END)"
    n = f"count(CASE WHEN {where} THEN {column} END)"
    return ratio(s, f"(100 * {n})", digits)


def count_when(cond: str) -> str:
    return f"count(CASE WHEN {cond} THEN 1 END)"
