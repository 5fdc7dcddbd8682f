"""Near-duplicate documents by MinHash buckets, with every link confirmed on whole shingle sets.

One hash per shingle fills all signature bins at once (one-permutation
hashing); empty bins borrow from full ones by a probe order that depends on
the bin only (optimal densification).  Documents whose signatures agree in a
band share a bucket.  Each bucket proposes links to one member only, its hub,
so a bucket of n documents costs n candidates instead of n * n.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priorsight.llm.bytehash import mix, shingle_sets, small_batches
from priorsight.llm.components import connected_components
from priorsight.llm.sizes import limit_arrow_batches, small_enough
from priorsight.session import materialize

#: With 36 bands of 5 bins, a pair of similarity 0.8 shares no bucket once in 1.7 million times.
BANDS, BAND_ROWS = 36, 5

#: Members of a bucket that one task compares with as many others at once.
BLOCK_MEMBERS = 400


@lru_cache(maxsize=4)
def _probe_order(bins: int) -> np.ndarray:
    """For each bin, the order in which it asks all others for a value; the lowest number comes first."""
    return mix(np.arange(bins * bins, dtype=np.uint64)).reshape(bins, bins)


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` minima for each non-empty sorted shingle set."""
    out = np.zeros((len(sets), bins), np.uint64)
    for row, hashes in zip(out, sets, strict=True):
        at = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
        full = at[first]
        row[full] = hashes[first]
        if len(full) < bins:
            empty = np.ones(bins, bool)
            empty[full] = False
            row[empty] = row[full[_probe_order(bins)[np.ix_(empty, full)].argmin(axis=1)]]
    return out


def band_hashes(minima: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit bucket key for each band of a signature."""
    grouped = minima.reshape(len(minima), bands, -1)
    keys = np.arange(bands, dtype=np.uint64)[None, :] + np.zeros((len(minima), 1), np.uint64)
    for i in range(grouped.shape[2]):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + grouped[:, :, i])
    return keys


def _describe(width: int, bands: int, rows: int):
    """Arrow batches of (doc_id, text, text_hash) to one row of counts, set fingerprint and bucket keys per document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column(1), width))
            sizes = np.array([len(s) for s in sets], np.int64)
            marks = mix(np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64) + sizes.astype(np.uint64))
            full = np.flatnonzero(sizes)
            keys = np.zeros((0, bands), np.uint64)
            if len(full):
                keys = band_hashes(signatures([sets[i] for i in full], bands * rows), bands)
            ends = np.concatenate(([0], np.cumsum((sizes > 0) * bands))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(sizes),
                    pa.array(marks.view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                ],
                names=["doc_id", "text_hash", "n_shingles", "mark", "buckets"],
            )

    return describe


def _shingles(width: int):
    """Arrow batches of (mark, text) to (mark, shingles)."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column(1), width))
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["mark", "shingles"])

    return shingles


def similar(common: Column, left: Column, right: Column, percent: int) -> Column:
    """Whether ``common`` shared elements of two sets reach ``percent`` of their union."""
    return 100 * common >= percent * (left + right - common)


def _compare(percent: int):
    """Links between the members of two blocks of a bucket that join different components."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group.side == 0], group[group.side == 1]
        same = not len(right)
        right = left if same else right
        sets = [np.asarray(s) for s in [*left.shingles, *([] if same else right.shingles)]]
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        # Shingles of a single member cannot be shared, and slices of the rest bound the matrix.
        shared = np.cumsum(np.bincount(codes, minlength=len(values)) > 1) - 1
        keep = np.bincount(codes)[codes] > 1
        owner, codes = owner[keep], shared[codes[keep]]
        order = np.argsort(codes, kind="stable")
        owner, codes = owner[order], codes[order]
        n, common, step = len(left), 0, 2048
        for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, step):
            a, b = np.searchsorted(codes, (start, start + step))
            grid = np.zeros((len(sets), step), np.float32)
            grid[owner[a:b], codes[a:b] - start] = 1
            common = common + grid[:n] @ (grid if same else grid[n:]).T
        common = np.zeros((n, len(right))) if isinstance(common, int) else common
        across = sizes[:n, None] + (sizes if same else sizes[n:])[None, :] - common
        found = 100 * common >= percent * across
        names = left.component.to_numpy(), right.component.to_numpy()
        at = np.nonzero(found & (names[0][:, None] != names[1][None, :]))
        pairs = pd.DataFrame({"u": names[0][at[0]], "v": names[1][at[1]]}).drop_duplicates()
        pa.default_memory_pool().release_unused()
        return pairs

    return compare


def _confirmed(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate links (mark, hub) whose whole sets are similar."""
    left = sets.select("mark", F.col("shingles").alias("own"))
    right = sets.select(F.col("mark").alias("hub"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("own", "other"))
    both = candidates.join(left, "mark").join(right, "hub")
    return both.filter(similar(common, F.size("own"), F.size("other"), percent)).select(
        F.col("mark").alias("u"), F.col("hub").alias("v")
    )


def _links_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that the hubs missed: compares the members of each bucket that still spans several components.

    ``members`` has (bucket, mark, component).  Buckets with the same members
    are compared once; large ones in pairs of blocks, so that no task holds
    more than two blocks.
    """
    spanning = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"), F.expr("bit_xor(xxhash64(mark))").alias("content"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        )
        .filter("low <> high")
        .groupBy("size", "content")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("mark"), F.col("blocks")).cast("int")
    dealt = (
        members.join(spanning, "bucket")
        .select("bucket", "mark", "component", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .select(
            "bucket", "mark", "component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
        )
    )
    return dealt.join(sets, "mark").groupBy("bucket", "a", "b").applyInPandas(_compare(percent), "u long, v long")


def near_duplicates(
    documents: DataFrame, *, width: int = 5, percent: int = 80, bands: int = BANDS, band_rows: int = BAND_ROWS
) -> DataFrame:
    """Group documents whose shingle sets reach ``percent`` of their union, directly or through others.

    Reads ``doc_id`` and ``text``; words are runs without ASCII white space,
    with A-Z lower-cased.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` (distinct ``width``-word shingles; a shorter text is one
    shingle), ``component_id`` (smallest doc_id of the group), ``kept``
    (whether the row has that id) and ``text_hash``.

    Null, empty and blank texts have no shingles and form groups of their own.
    Repeated rows get equal results; rows that share a doc_id but not the text
    are judged one by one.  Equal sets are compared once, whatever their number.
    """
    limit_arrow_batches(documents)
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    schema = "doc_id long, text_hash long, n_shingles long, mark long, buckets array<long>"
    described = materialize(texts.mapInArrow(_describe(width, bands, band_rows), schema))

    # Equal shingle sets have equal buckets: one document stands for all that have the set.
    classes = (
        described.filter("mark is not null")
        .groupBy("mark")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("holder"), F.first("buckets").alias("buckets"))
    )
    placed = classes.select("mark", "holder", F.explode("buckets").alias("bucket"))
    hubs = placed.groupBy("bucket").agg(F.min("mark").alias("hub"), F.count("*").alias("size")).filter("size > 1")
    members = materialize(placed.join(hubs, "bucket").select("bucket", "mark", "hub", "holder.*"))

    wanted = materialize(members.select("mark", "doc_id", "text_hash").distinct())
    sets = materialize(
        texts.join(small_enough(wanted), ["doc_id", "text_hash"])
        .groupBy("mark")
        .agg(F.first("text").alias("text"))
        .mapInArrow(_shingles(width), "mark long, shingles array<long>")
    )
    stars = members.filter("mark <> hub").select("mark", "hub").distinct()
    near = connected_components(_confirmed(stars, sets, percent)).withColumnRenamed("node", "mark")

    reached = members.select("bucket", "mark").join(near, "mark", "left")
    reached = reached.select("bucket", "mark", F.coalesce("component", "mark").alias("component"))
    joined = connected_components(_links_across(reached, sets, percent)).select(
        F.col("node").alias("component"), F.col("component").alias("wider")
    )

    root = F.coalesce("wider", "component", "mark")
    rooted = (
        described.filter("mark is not null").groupBy("mark").agg(F.min("doc_id").alias("first_id"))
        .join(near, "mark", "left")
        .withColumn("component", F.coalesce("component", "mark"))
        .join(joined, "component", "left")
        .select("mark", "first_id", root.alias("root"))
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    groups = rooted.join(smallest, "root").select("mark", "smallest_id")
    group_id = F.coalesce("smallest_id", "doc_id")
    return described.join(groups, "mark", "left").select(
        "doc_id", "n_shingles", group_id.alias("component_id"), (F.col("doc_id") == group_id).alias("kept"), "text_hash"
    )
