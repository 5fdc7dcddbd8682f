"""Column expressions used throughout the package.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Rounding works on integers (counts, or hundredths of an
hour) so that results never depend on floating-point summation order, and the
calendar helpers work on epoch microseconds so that weeks and weekdays are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text fields: space, tab and no-break space.
WHITESPACE = " \t\u00a0"

PENDING = "pending"
APPROVED = "approved"
DENIED = "denied"
ACCEPTED_STATUSES = (APPROVED, DENIED, PENDING)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and no-break spaces; NULL stays NULL."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def normalized_status(c: Column | str = "status") -> Column:
    """Status trimmed of white space and lower-cased."""
    return F.lower(strip_ws(c))


def is_decided(status: Column | str = "status") -> Column:
    """A normalised status that is known to be neither missing nor pending."""
    s = col(status)
    return s.isNotNull() & (s != PENDING)


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of integers for a positive divisor."""
    return idiv(a - F.pmod(a, b), b)


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals.

    Exact for integer inputs: the rounding is done in integer arithmetic and
    only the final quotient by a power of ten is a double.  NULL when the
    denominator is zero or NULL.
    """
    scale = 10**digits
    n = num.cast("long")
    d = den.cast("long")
    magnitude = idiv(F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed / F.lit(float(scale)))


def pct_half_up(num: Column, den: Column, digits: int = 2) -> Column:
    """Percentage ``100 * num / den`` rounded half up; NULL when ``den`` is 0."""
    return ratio_half_up(num.cast("long") * F.lit(100), den, digits)


def hundredths(hours: Column | str) -> Column:
    """Hours held with two decimals, as a whole number of hundredths."""
    return F.round(col(hours) * F.lit(100.0)).cast("long")


def avg_hours_half_up(hundredths_sum: Column, rows: Column, digits: int = 2) -> Column:
    """Average of hour values given their summed hundredths and their count."""
    return ratio_half_up(hundredths_sum, rows * F.lit(100), digits)


def to_micros(value: datetime) -> int:
    """Epoch microseconds of a datetime; a naive value is taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(value: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def utc_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of a timestamp."""
    return floor_div(F.unix_micros(col(ts)), F.lit(MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(utc_day(ts))


def week_start(ts: Column | str) -> Column:
    """Monday of the UTC week of a timestamp, as a date (1970-01-01 was a Thursday)."""
    day = utc_day(ts)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")


def dow_sunday0(ts: Column | str) -> Column:
    """Weekday with Sunday 0 to Saturday 6."""
    return F.pmod(utc_day(ts) + F.lit(4), F.lit(7)).cast("int")


def weekday_monday0(ts: Column | str) -> Column:
    """Weekday with Monday 0 to Sunday 6."""
    return F.pmod(utc_day(ts) + F.lit(3), F.lit(7)).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour 0-23 of a timestamp."""
    hours = floor_div(F.unix_micros(col(ts)), F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def age_hours_half_up(as_of_micros: int, ts: Column | str) -> Column:
    """Hours from ``ts`` to the as-of instant, rounded half up to 2 decimals."""
    micros = F.lit(as_of_micros) - F.unix_micros(col(ts))
    return ratio_half_up(micros, F.lit(MICROS_PER_HOUR), 2)


def urgency_type(is_urgent: Column | str = "is_urgent") -> Column:
    return F.when(col(is_urgent), F.lit("Expedited")).otherwise(F.lit("Standard"))
