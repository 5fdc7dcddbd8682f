"""How text filters interact: what each one removes in every order in which they could run.

A document that fails some of five filters survives exactly those sets of
filters that hold none of them.  Its 32-bit word has one bit for each of the 32
sets, set if the document survives it.  Counting each bit over all words gives
the survivors of every set, and from these follow all 120 orders at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorsight.llm.bytehash import small_batches
from priorsight.llm.sizes import limit_arrow_batches, small_enough
from priorsight.session import materialize

#: The filters of ``judge_texts``: too short, repetitive, shouting, holding markup symbols, copy of an earlier document.
FILTERS = "ABCDE"

#: Bytes of a text whose words are split at once.
BLOCK_BYTES = 1 << 20

#: Parts whose counts a task holds at once.
HELD_PARTS = 1_000

_SYMBOLS = re.compile(rb"[#$%&*|]")
_SPACE = re.compile(rb"[ \t-\r]")
_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
_CONTINUATION = bytes(range(128, 192))


def _words(text: bytes) -> tuple[int, int]:
    """Number of words and of different words; long texts are split piece by piece."""
    total, different, start = 0, set(), 0
    while start < len(text):
        border = _SPACE.search(text, start + BLOCK_BYTES) if len(text) - start > BLOCK_BYTES else None
        end = border.start() if border else len(text)
        words = text[start:end].split()
        total += len(words)
        different.update(words)
        start = end
    return total, len(different)


def _failed(text: bytes) -> int:
    """Bits of the filters A to D that a text fails."""
    words, different = _words(text)
    capitals = len(text.translate(None, _NOT_CAPITALS))
    points = len(text.translate(None, _CONTINUATION))
    checks = (words < 100, 100 * different < 80 * words, 100 * capitals > 10 * points, bool(_SYMBOLS.search(text)))
    return sum(bad << bit for bit, bad in enumerate(checks))


def judge_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``failed``, with one bit for each of the ``FILTERS`` that a document fails.

    A: fewer than 100 words; B: fewer than 80% of its words differ; C: more
    than 10% of its characters are A to Z; D: it holds one of ``#$%&*|``; E: a
    smaller ``doc_id`` has the same text.  Words end at ASCII white space and
    are case-sensitive.  A null text counts as an empty one.  Repeated rows of
    a document are no copies of each other.
    """
    limit_arrow_batches(documents)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            failed, keys = [], []
            for text in batch.column(2):
                text = text.as_py() or b""
                failed.append(_failed(text))
                keys.append(hashlib.sha256(text).digest())
            columns = [batch.column(0), batch.column(1), pa.array(failed, pa.int32()), pa.array(keys, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "failed", "text_key"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("binary"))
    judged = materialize(rows.mapInArrow(judge, "doc_id long, lang string, failed int, text_key binary"))
    copied = judged.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    joined = judged.join(small_enough(materialize(copied.drop("last"))), "text_key", "left")
    copy = F.when(F.col("doc_id") > F.col("first"), 16).otherwise(0)
    return joined.select("doc_id", "lang", F.col("failed").bitwiseOR(copy).alias("failed"))


def survival_words(filters: int) -> np.ndarray:
    """For each set of failed filters the word whose bit ``s`` says whether filter set ``s`` lets a document pass."""
    sets = np.arange(1 << filters, dtype=np.uint64)
    passes = (sets[:, None] & sets[None, :]) == 0
    return (passes.astype(np.uint64) << sets[None, :]).sum(axis=1).astype(np.uint32)


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first.

    A carry-save adder turns three words of one weight into one of the same
    and one of twice the weight, for all 32 bits at once.
    """
    counts, weight, shifts = np.zeros(32, np.int64), 1, np.arange(32, dtype=np.uint32)
    while len(words):
        carried = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third : 2 * third], words[2 * third : 3 * third], words[3 * third :]
            either = a ^ b
            carried.append((a & b) | (either & c))
            words = np.concatenate((either ^ c, rest))
        counts += weight * ((words[:, None] >> shifts) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carried) if carried else words[:0], 2 * weight
    return counts


def count_survivors(judged: DataFrame, filters: int = 5) -> DataFrame:
    """Survivors of every set of filters, from rows of ``part``, ``failed``, ``good`` and ``toxic``.

    Returns ``part``, ``passed`` (the set, one bit a filter), ``kept``, ``good``
    and ``toxic``.  At most five filters fit into a word.
    """
    if not 1 <= filters <= 5:
        raise ValueError("between one and five filters can be audited")
    table = survival_words(filters)

    def rows(held: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part, counts in held.items():
            sets = range(1 << filters)
            columns = [pa.array([part] * len(sets), pa.string()), pa.array(sets, pa.int32()), *map(pa.array, counts[:, : len(sets)])]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "passed", "kept", "good", "toxic"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            words = table[np.asarray(batch.column(1))]
            marked = [np.asarray(batch.column(i).cast(pa.int8())).astype(bool) for i in (2, 3)]
            parts = batch.column(0).dictionary_encode()
            codes = np.asarray(parts.indices)
            for code, part in enumerate(parts.dictionary.to_pylist()):
                ours = codes == code
                found = np.stack([count_bits(words[ours]), *(count_bits(words[ours & m]) for m in marked)])
                held[part] = held.get(part, 0) + found
            if len(held) > HELD_PARTS:
                yield from rows(held)
                held = {}
        yield from rows(held)

    counted = judged.select("part", "failed", "good", "toxic").mapInArrow(
        count, "part string, passed int, kept long, good long, toxic long"
    )
    return counted.groupBy("part", "passed").agg(*(F.sum(c).alias(c) for c in ("kept", "good", "toxic")))


def _order_rows(counts: pd.DataFrame, filters: Sequence[str]) -> pd.DataFrame:
    """Every order and step of one part, from its survivors by filter set."""
    kept, good, toxic = (counts.sort_values("passed")[c].tolist() for c in ("kept", "good", "toxic"))
    everything, rows, shares = len(kept) - 1, [], dict.fromkeys(filters, 0)
    for order in permutations(range(len(filters))):
        before = 0
        for step, chosen in enumerate(order, 1):
            bit = 1 << chosen
            after = before | bit
            removed = kept[before] - kept[after]
            shares[filters[chosen]] += removed
            rows.append((
                "".join(filters[i] for i in order), step, filters[chosen], kept[after], removed,
                kept[0] - kept[bit] - removed, kept[everything ^ bit] - kept[everything],
                good[before] - good[after], toxic[before] - toxic[after],
            ))
            before = after
    names = ["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    out = pd.DataFrame(rows, columns=names)
    return out.assign(part=counts["part"].iloc[0], shapley=out["filter"].map(shares))


def audit_filters(judged: DataFrame, labels: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What each filter removes, in every part and every order of the filters.

    ``judged`` has ``doc_id``, ``part`` and ``failed`` (bit i for the filter
    named ``filters[i]``), ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``, of which 1 marks good and toxic documents.  Documents without
    labels are neither; of several labels of a document any 1 counts.

    Returns a row for each ``part`` (a null part is the empty string),
    ``filter_order`` and ``step``, with the step's ``filter`` and the counts

    * ``kept`` after the step and ``removed`` by it; ``good_lost`` and ``toxic_lost`` are the labelled ones removed;
    * ``redundant``: failing this filter, but removed by an earlier one;
    * ``unique_fails``: failing this filter only;
    * ``shapley``: what the filter removes, summed over all orders.

    An empty table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    no = F.lit(False)
    rows = judged.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), "failed").join(marks, "doc_id", "left")
    rows = rows.select("part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
    order = (
        "part string, filter_order string, step int, filter string, kept long, removed long, redundant long,"
        " unique_fails long, good_lost long, toxic_lost long, shapley long"
    )
    survivors = count_survivors(rows, len(filters))
    names = [c.split()[0] for c in order.split(", ")]
    return survivors.groupBy("part").applyInPandas(lambda counts: _order_rows(counts, filters)[names], order)
