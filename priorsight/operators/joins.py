"""Joining the fact to dimension tables with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped whole to every executor.  Bigger sides
# take a shuffle join, where adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(dim: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only after counting that it fits ``row_limit`` rows."""
    if dim.limit(row_limit + 1).count() <= row_limit:
        return F.broadcast(dim)
    return dim


def left_join_dim(fact: DataFrame, dim: DataFrame, key: str | Column, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left outer equi-join of the fact to a dimension on an exact key."""
    return fact.join(checked_broadcast(dim, row_limit), on=key, how="left")
