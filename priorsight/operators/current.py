"""Current state of each request: the snapshot with the latest ``created_at``.

The feed holds one row per request per daily extract plus exact
re-deliveries.  The latest snapshot is picked with ``max`` over a struct led
by ``created_at``: an aggregate, so Spark combines partial maxima on the map
side before the shuffle and a request (or a pile of copies of one request)
never has to sit in a single task as a whole group.  Rows that tie on
``(request_id, created_at)`` are identical, so the choice among them is moot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorsight.sources.schemas import REQUEST_COLUMNS


def latest_snapshots(
    requests: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = "request_id",
    order: str = "created_at",
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    ``columns`` limits the carried columns (the key and order column are always
    kept), which lets the Parquet scan read only what the caller needs.
    """
    wanted = list(columns) if columns is not None else list(requests.columns)
    carried = [c for c in wanted if c not in (key, order)]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in carried])
    latest = requests.select(key, order, *carried).groupBy(key).agg(F.max(packed).alias("_latest"))
    return latest.select(
        *[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in wanted]
    )


def current_requests(requests: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest snapshot per request, columns in feed order (all 18 by default)."""
    wanted = list(columns) if columns is not None else list(REQUEST_COLUMNS)
    if "request_id" not in wanted:
        wanted = ["request_id", *wanted]
    return latest_snapshots(requests, wanted)
