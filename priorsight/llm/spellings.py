"""Grouping rare spellings with the frequent word that they differ from by one letter.

Words one edit apart are found by their chunks.  A word is cut into two
disjoint chunks; one edit spoils at most one of them, so the other one is also
in the near word, at the same place or shifted by one.  A half shared by very
many words would still give too many pairs, so the spoilt half is cut in two
again: a word is looked up by each of its four ways to keep one half and one
quarter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priorsight.llm.bytehash import small_batches
from priorsight.llm.sizes import limit_arrow_batches, small_enough
from priorsight.session import materialize

#: Letters of a word, once A to Z are lower-cased.
LETTERS = "a-zÀ-ÿ"

#: Different words that a task counts before it passes their counts on.
HELD_WORDS = 200_000


def count_words(documents: DataFrame, *, shortest: int = 7, least: int = 2, slips: int = 0) -> DataFrame:
    """``word`` and ``n`` of all words of at least ``shortest`` letters that occur ``least`` times in ``text``.

    With ``slips``, one in so many words per document loses a letter first, as
    if mistyped: the CRC-32 of ``doc_id``, a colon and the word decides which
    word and which letter, so reruns agree.  That gives a corpus known
    misspellings to measure with.  A null ``doc_id`` is written as nothing.
    Null texts have no words; repeated rows count each time.
    """
    limit_arrow_batches(documents)
    pattern = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def typed(word: str, doc_id: int | None) -> str:
        code = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
        at = code % len(word)
        return word if code % slips else word[:at] + word[at + 1 :]

    def counts(held: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in small_batches(batches, 500):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                runs = map(re.Match.group, pattern.finditer((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if slips:
                    for word, n in Counter(runs).items():
                        held[typed(word, doc_id)] += n
                else:
                    held.update(runs)
            if len(held) > HELD_WORDS:
                yield counts(held)
                held.clear()
        yield counts(held)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    counted = rows.mapInArrow(count, "word string, n long").filter(F.length("word") >= shortest)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _kept_parts(length: Column, longer: int) -> Column:
    """Keys of the four ways to drop a quarter of a word of ``length`` letters, for a word ``longer`` by 0 or 1.

    A key names the length, the dropped quarter and the letters on both sides
    of it; in the longer word those behind the quarter are shifted.
    """
    borders = [F.floor(length * i / 4).cast("int") for i in range(5)]
    word = F.col("word")
    keys = []
    for i in range(4):
        front = F.substring(word, F.lit(1), borders[i])
        back = F.substring(word, borders[i + 1] + 1 + longer, length)
        keys.append(F.xxhash64(length, F.lit(i), front, back))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` that differ by one inserted, deleted or replaced letter.

    Returns ``word``, ``n``, ``near`` and ``near_n``, each pair once in each
    direction.  Words need at least four letters and must not repeat.
    """
    length = F.length("word")
    chunks = words.select("word", "n", F.explode(_kept_parts(length, 0)).alias("key"))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(_kept_parts(length - 1, 1)).alias("key"))
    same = chunks.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    replaced = chunks.join(same, "key").filter("word < near")
    inserted = chunks.join(grams, "key")
    pairs = replaced.unionByName(inserted).filter(F.levenshtein("word", "near", 1) == 1).drop("key").distinct()
    both = "array(struct(word, n, near, near_n), struct(near as word, near_n as n, word as near, n as near_n))"
    return pairs.selectExpr(f"inline({both})")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``form``; every pass doubles the steps taken."""
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = small_enough(steps.select(F.col("word").alias("root"), F.col("root").alias("next")))
        moved = materialize(steps.join(onward, "root", "left"))
        if moved.filter("next is not null").isEmpty():
            return steps
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(words: DataFrame, *, ratio: int = 10) -> DataFrame:
    """The standard form of every word of ``words``, from ``word`` and ``n`` as ``count_words`` gives them.

    A word's ``form`` is the most frequent word one edit away (of equal ones
    the first by code point), if that occurs at least ``ratio`` times as often;
    else it is null.  ``root`` follows the forms to the last one, and is the
    word itself if it has none.  Also returns ``n_near``, the number of words
    one edit away, and ``form_n``, how often the form occurs.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms cannot go round in a circle")
    words = materialize(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    joined = materialize(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    rooted = joined.join(small_enough(_roots(joined.filter("form is not null"))), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
