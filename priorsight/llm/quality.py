"""A quality classifier trained without labels, from heuristics that disagree.

Simple heuristics vote on each document.  Expectation-maximisation over the
counts of all vote patterns estimates how accurate each heuristic is, and the
resulting probabilities train a linear scorer of hashed text features, which
then judges every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from priorsight.llm.bytehash import mix, text_blocks, word_hashes
from priorsight.llm.sizes import limit_arrow_batches
from priorsight.session import materialize

#: Documents that the scorer is fitted on; the heuristics' accuracies come from all documents.
FIT_DOCUMENTS = 4_000

BUCKETS = 1_024

#: Share of a document above which a heuristic votes "poor".
HEURISTICS = {
    "symbols": 0.04,  # ASCII symbols other than common punctuation, of all bytes
    "symbol_runs": 0.01,  # a symbol after the same symbol, of all bytes
    "short_lines": 0.05,  # line breaks and bars, of all bytes
    "capitals": 0.30,  # capitals, of all ASCII letters
    "capital_pairs": 0.10,  # a capital after a capital, of all bytes
    "said_again": 0.15,  # words equal to the one before them
    "few_words": 0.25,  # words equal to one of the eight before them
    "exclaimed": 0.02,  # exclamation and question marks, of all bytes
}

_SYMBOL, _LETTER, _CAPITAL, _BAR, _MARK = (np.zeros(256, bool) for _ in range(5))
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-"]] = True
_CAPITAL[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = True
_BAR[[10, ord("|")]] = True
_MARK[[ord("!"), ord("?")]] = True

#: Classes of bytes for shape features: ASCII letters and digits by kind, everything else as itself.
#: Of other letters the first byte counts, which tells alphabets apart.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[48:58], _SHAPE[128:192] = 65, 97, 48, 128


def describe(column: pa.Array, *, hashed: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Heuristic shares and, if ``hashed``, hashed features of a few texts at a time, one row per text."""
    for _, _, data, offsets in text_blocks(column):
        texts = len(offsets) - 1
        text = np.repeat(np.arange(texts), np.diff(offsets))

        def count(flags, text=text, texts=texts):
            return np.bincount(text[: len(flags)][flags], minlength=texts).astype(float)

        words, first = word_hashes(data, offsets)
        owner = np.repeat(np.arange(texts), np.diff(first))
        again = np.zeros(len(words), bool)
        for back in range(1, 9):
            again[back:] |= (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
            if back == 1:
                repeated = again.copy()
        size, n_words = np.maximum(1, np.diff(offsets)), np.maximum(1, np.diff(first))
        capital, symbol = _CAPITAL[data], _SYMBOL[data]
        shares = np.stack(
            [
                count(symbol) / size,
                count(symbol[1:] & (data[1:] == data[:-1])) / size,
                count(_BAR[data]) / size,
                np.maximum(0, count(capital) - 1) / np.maximum(1, count(_LETTER[data])),
                count(capital[1:] & capital[:-1]) / size,
                np.bincount(owner[repeated], minlength=texts) / n_words,
                np.bincount(owner[again], minlength=texts) / n_words,
                count(_MARK[data]) / size,
            ],
            axis=1,
        )
        if not hashed:
            yield shares, None
            continue
        shape = _SHAPE[data]
        bucket = np.zeros(0, np.int64)
        if len(data) > 2:
            bucket = (mix((shape[:-2] << np.uint64(16)) + (shape[1:-1] << np.uint64(8)) + shape[2:]) % np.uint64(BUCKETS - 16)).astype(np.int64)
        grams = np.bincount(text[: len(bucket)] * BUCKETS + bucket, minlength=texts * BUCKETS).reshape(texts, BUCKETS) / size[:, None]
        for i, flags in enumerate((repeated, again)):
            grams[:, BUCKETS - 1 - i] = np.bincount(owner[flags], minlength=texts) / n_words
        yield shares, np.sqrt(grams).astype(np.float32)


def votes(shares: np.ndarray) -> np.ndarray:
    """Each document's votes for "poor" as the bits of a number."""
    return ((shares > np.array(list(HEURISTICS.values()))) << np.arange(len(HEURISTICS))).sum(axis=1)


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, voters: int, passes: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for voters of unknown accuracy.

    Returns the probability of "poor" for each vote pattern, and for each voter
    its rates of "poor" votes on good and on poor documents.  Voters count as
    independent given the quality; starts from the majority of weak votes.
    """
    cast = (patterns[:, None] >> np.arange(voters)) & 1
    poor = np.where(cast.sum(axis=1) > 1, 0.95, np.where(cast.sum(axis=1) == 1, 0.5, 0.02))
    for _ in range(passes):
        weights = np.stack([(1 - poor) * counts, poor * counts])
        totals = weights.sum(axis=1) + 2
        rates = (weights @ cast + np.array([[0.02], [1.0]])) / totals[:, None]
        chances = np.log(totals / totals.sum())[:, None] + np.log(rates) @ cast.T + np.log1p(-rates) @ (1 - cast).T
        poor = 1 / (1 + np.exp(np.clip(chances[0] - chances[1], -500, 500)))
    return poor, rates


def fit_scorer(features: np.ndarray, poor: np.ndarray, passes: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps with a small penalty."""
    features = features.astype(float)
    mean = features.mean(axis=0)
    centred = features - mean
    weights = speed = np.zeros(features.shape[1])
    offset = offset_speed = 0.0
    step = 4 / (np.linalg.eigvalsh(centred.T @ centred / len(centred))[-1] + 1)
    for _ in range(passes):
        ahead, offset_ahead = weights + 0.9 * speed, offset + 0.9 * offset_speed
        error = 1 / (1 + np.exp(-(centred @ ahead + offset_ahead))) - poor
        speed = 0.9 * speed - step * (error @ centred / len(poor) + 1e-5 * ahead)
        offset_speed = 0.9 * offset_speed - step * error.mean()
        weights, offset = weights + speed, offset + offset_speed
    return weights, float(offset - mean @ weights)


@F.arrow_udf(IntegerType())
def _votes(texts: pa.Array) -> pa.Array:
    found = [votes(shares) for shares, _ in describe(texts, hashed=False)]
    return pa.array(np.concatenate([*found, np.zeros(0, int)]), pa.int32())


def fit_quality(documents: DataFrame) -> Callable[[Column], Column]:
    """Learn from ``text`` of all documents; returns a function from a text column to the probability of poor quality.

    Vote patterns are counted over all documents (a few hundred rows at most);
    the scorer is fitted on ``FIT_DOCUMENTS`` of them, drawn by a hash of the
    text.  Null and empty texts get the probability of texts that no heuristic
    finds poor.  Without documents every probability is 0.
    """
    limit_arrow_batches(documents)
    voted = materialize(documents.select(F.xxhash64("text").alias("text_hash"), _votes("text").alias("pattern")))
    counts = voted.groupBy("pattern").count().orderBy("pattern").toPandas()
    weights, offset, unmarked = np.zeros(BUCKETS), -50.0, 0.0
    if len(counts):
        patterns = counts["pattern"].to_numpy()
        poor, _ = estimate_accuracies(patterns, counts["count"].to_numpy(), len(HEURISTICS))
        unmarked = float(poor[patterns == 0][0]) if 0 in patterns else 0.0
        chosen = voted.select("text_hash").distinct().orderBy("text_hash").limit(FIT_DOCUMENTS)
        last = chosen.agg(F.max("text_hash")).first()[0]
        sample = documents.filter(F.xxhash64("text") <= last).select("text").distinct().mapInArrow(_feature_rows, "pattern int, features binary")
        rows = sample.orderBy("features").collect()
        features = np.stack([np.frombuffer(r["features"], np.float32) for r in rows])
        weights, offset = fit_scorer(features, poor[np.searchsorted(patterns, [r["pattern"] for r in rows])])

    @F.arrow_udf("double")
    def poor_probability(texts: pa.Array) -> pa.Array:
        found = np.concatenate([*(features @ weights + offset for _, features in describe(texts)), np.zeros(0)])
        empty = np.asarray(pc.binary_length(texts.fill_null(""))) == 0
        return pa.array(np.where(empty, unmarked, 1 / (1 + np.exp(-np.clip(found, -500, 500)))))

    return poor_probability


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shares, features in describe(batch.column(0)):
            packed = pa.array([f.tobytes() for f in features], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(votes(shares).astype(np.int32)), packed], names=["pattern", "features"])


def judge_quality(documents: DataFrame, *, most: float = 0.5) -> DataFrame:
    """One row per input row: ``doc_id``, ``poor_probability`` and ``kept`` (not above ``most``)."""
    poor = fit_quality(documents)
    return documents.select("doc_id", poor(F.col("text")).alias("poor_probability")).withColumn(
        "kept", F.col("poor_probability") <= most
    )
