"""The figures behind all dashboard charts, for every choice of the payer filter, from one pass over the requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priorsight.functions.exprs import (
    APPROVED,
    DENIED,
    PENDING,
    avg_hours_half_up,
    hundredths,
    is_decided,
    month_start,
    pct_half_up,
    strip_ws,
    urgency_type,
    week_start,
)
from priorsight.operators.joins import left_join_dim

CHART_REQUEST_COLUMNS = [
    "payer_id",
    "procedure_code",
    "submitted_at",
    "status",
    "is_urgent",
    "denial_reason_code",
    "elapsed_hours",
    "sla_breach_flag",
]

#: What requests are counted by besides their payer.
_KEYS = ["denial_reason_code", "procedure_code", "urgency_type", "submission_month", "submission_week"]


def _bar(chart: str, rows: Column, shown: Column, of: Column, payer: bool = False, category: str = "", period: str = "") -> Column:
    """One entry of a chart: ``shown`` out of ``of``, if the cell holds any of the chart's ``rows``."""
    fields = {
        "chart": F.lit(chart),
        "payer_id": F.col("payer_id") if payer else F.lit(None).cast("string"),
        "category": F.col(category) if category else F.lit(None).cast("string"),
        "period": F.col(period) if period else F.lit(None).cast("date"),
        "shown": shown.cast("long"),
        "of": of.cast("long"),
    }
    return F.when(rows > 0, F.struct(*[value.alias(name) for name, value in fields.items()]))


def dashboard_charts(requests: DataFrame, procedures: DataFrame) -> DataFrame:
    """Values of the eight charts without a payer filter (NULL) and for each payer alone.

    ``requests`` are status-normalised current requests.  Grouping sets count
    them by payer and each chart's own key in one aggregation; all parts of the
    charts' figures add up, so the unfiltered charts are sums of those cells.

    Returns ``payer_filter``, ``chart``, ``payer_id``, ``category``, ``period``
    and ``value``; fields that a chart does not use are NULL.  Requests without
    a payer are part of the unfiltered charts only.
    """
    decided = is_decided("status")
    hours = F.when(decided, F.col("elapsed_hours"))
    reasoned = (F.col("status") == DENIED) & F.col("denial_reason_code").isNotNull()
    counts = {
        "requests": F.count(F.lit(1)),
        "approved": F.count_if(F.col("status") == APPROVED),
        "denied": F.count_if(F.col("status") == DENIED),
        "reasoned": F.count_if(reasoned),
        "pending": F.count_if(F.col("status") == PENDING),
        "decided": F.count_if(decided),
        "in_time": F.count_if(decided & (F.col("sla_breach_flag") == F.lit(False))),
        "breached": F.count_if(F.col("sla_breach_flag")),
        "hours_sum": F.coalesce(F.sum(hundredths(hours)), F.lit(0)),
        "hours_n": F.count(hours),
    }
    rows = requests.withColumns(
        {
            "urgency_type": urgency_type("is_urgent"),
            "submission_month": month_start("submitted_at"),
            "submission_week": week_start("submitted_at"),
        }
    )
    # Of the bits of grouping_id, the one of the key that a cell is counted by is 0.
    cells = rows.groupingSets([["payer_id"], *[["payer_id", key] for key in _KEYS]], "payer_id", *_KEYS).agg(
        F.grouping_id().alias("set"), *[count.alias(name) for name, count in counts.items()]
    )
    specialties = procedures.select("procedure_code", strip_ws("specialty").alias("specialty"))
    cells = left_join_dim(cells, specialties, "procedure_code")
    n = {name: F.col(name) for name in counts}
    one = F.lit(1)
    bars = {
        None: [
            _bar("approval_time", n["requests"], n["hours_sum"], n["hours_n"], payer=True),
            _bar("breach_rate", n["requests"], n["breached"], n["decided"], payer=True),
        ],
        "denial_reason_code": [_bar("denial_reasons", n["reasoned"], n["reasoned"], one, payer=True, category="denial_reason_code")],
        "procedure_code": [
            _bar("procedure_denials", n["requests"], n["denied"], n["requests"], category="procedure_code"),
            _bar("specialty_denials", n["requests"], n["denied"], n["requests"], category="specialty"),
        ],
        "urgency_type": [_bar("pending_urgency", n["pending"], n["pending"], one, category="urgency_type")],
        "submission_month": [_bar("approval_trend", n["decided"], n["approved"], n["decided"], payer=True, period="submission_month")],
        "submission_week": [_bar("weekly_compliance", n["decided"], n["in_time"], n["decided"], period="submission_week")],
    }
    ungrouped = (1 << len(_KEYS)) - 1
    of_set = F.when(F.col("set") == ungrouped, F.array(*bars[None]))
    for place, name in enumerate(reversed(_KEYS)):
        of_set = of_set.when(F.col("set") == ungrouped ^ (1 << place), F.array(*bars[name]))
    filters = F.array_distinct(F.array(F.lit(None).cast("string"), "payer_id"))
    entries = cells.select(filters.alias("filters"), F.explode(F.array_compact(of_set)).alias("bar"))
    shown = entries.select(F.explode("filters").alias("payer_filter"), "bar.*")
    key = ["payer_filter", "chart", "payer_id", "category", "period"]
    totals = shown.groupBy(*key).agg(F.sum("shown").alias("shown"), F.sum("of").alias("of"))
    value = (
        F.when(F.col("chart") == "approval_time", avg_hours_half_up(F.col("shown"), F.col("of")))
        .when(F.col("chart").isin("denial_reasons", "pending_urgency"), F.col("shown").cast("double"))
        .otherwise(pct_half_up(F.col("shown"), F.col("of")))
    )
    return totals.select(*key, value.alias("value"))
