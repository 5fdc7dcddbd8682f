"""Balanced shards whose equal texts stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priorsight.llm.sizes import small_enough
from priorsight.session import materialize

#: Groups above this share of a shard are scheduled one by one; smaller ones travel in bundles of about this share.
FINEST_SHARE = 1 / 250

#: Rows numbered by one task.
ROWS_PER_RUN = 50_000


def longest_first(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Give each item, largest first, to the shard with the least so far."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item in sorted(sizes, key=lambda i: (-sizes[i], i)):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + sizes[item], shard))
    return placed


def shard_documents(documents: DataFrame, shards: int, *, overhead: int = 16) -> DataFrame:
    """Spread documents over ``shards`` so that their bytes are near equal and equal texts share a shard.

    A document weighs its UTF-8 bytes plus ``overhead``.  Only items above a
    fixed share of a shard are scheduled one by one, so the schedule holds a
    bounded number of items at any corpus size: at most ``shards /
    FINEST_SHARE`` large groups, twice as many bundles of small groups, and as
    many finer bundles that even out the rest.

    Returns ``doc_id``, ``size``, ``text_crc32`` (null for null texts),
    ``shard`` and ``slot`` (0, 1, ... within the shard).  Null texts form one
    group.  Repeated rows are placed and numbered one by one.  A group larger
    than a shard's share makes its shard larger than the others.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = materialize(
        documents.select(
            F.col("doc_id").cast("long"),
            (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long").alias("size"),
            F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
            F.xxhash64("text", F.octet_length("text"), F.crc32(F.encode("text", "UTF-8"))).alias("text_group"),
        )
    )
    groups = materialize(rows.groupBy("text_group").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    limit = max(1, int(total / shards * FINEST_SHARE))
    bundles = int(2 * shards / FINEST_SHARE)
    # Nine tenths of the small groups fill even bundles; the others fill as many fine ones, which are placed last.
    coarse = F.pmod(F.xxhash64("text_group", F.lit(1)), F.lit(10)) < 9
    spread = F.pmod(F.xxhash64("text_group", F.lit(2)), F.lit(bundles))
    small = groups.filter(F.col("size") < limit).select(
        "text_group", "size", F.when(coarse, spread).otherwise(bundles + spread).alias("item")
    )
    large = groups.filter(F.col("size") >= limit).select("text_group", "size", F.col("text_group").alias("item"))
    items = small.groupBy("item").agg(F.sum("size").alias("size")).unionByName(large.select("item", "size"))
    sizes = {r["item"]: r["size"] for r in items.collect()}
    schedule = documents.sparkSession.createDataFrame(list(longest_first(sizes, shards).items()), "item long, shard int")
    where = small.unionByName(large).join(F.broadcast(schedule), "item")
    placed = materialize(rows.join(where.select("text_group", "shard"), "text_group"))

    runs = max(1, -(-placed.count() // (shards * ROWS_PER_RUN)))
    placed = placed.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_group"))
    return placed.join(small_enough(offsets), ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + within - 1).alias("slot")
    )
