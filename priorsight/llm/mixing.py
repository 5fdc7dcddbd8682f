"""Mixing document sources to target weights along a training schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priorsight.llm.sizes import small_enough
from priorsight.session import materialize

#: Weights of sources in name order, repeating.
WEIGHTS = (5, 2, 1)

#: Words that the mix takes, as a multiple of all words, and the most of any source.
TOTAL_SHARE, MOST_PASSES = 1.5, 2

#: Weight of a source over the course of training, from its first to its last step, relative to its average.
#: Sources of the largest weight start low and grow; all others fade.
RISING, FADING = (0.5, 1.5), (1.2, 0.8)

#: Documents whose words one task adds up.
ROWS_PER_RUN = 50_000


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Words to take from each source of ``(source, source_size)``.

    Sources share ``TOTAL_SHARE`` of all words by weight.  None gets more than
    ``MOST_PASSES`` times its own words; what a full source leaves goes to the
    others by weight, until none is above its limit.
    """
    spark = sizes.sparkSession
    ranked = sizes.orderBy(F.asc_nulls_last("source")).rdd.zipWithIndex().map(lambda r: (r[0][0], r[0][1], r[1]))
    ranked = spark.createDataFrame(ranked, "source string, source_size long, place long")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    limits = materialize(ranked.withColumns({"weight": weight, "most": (F.col("source_size") * MOST_PASSES).cast("double")}))
    total = TOTAL_SHARE * (limits.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        above = F.col("most") <= F.col("weight") * level
        taken = limits.agg(
            F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0.0)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)
        ).first()
        if taken[2] == full or not taken[1]:
            return limits.withColumn("target", F.least("most", F.col("weight") * level))
        level, full = (total - taken[0]) / taken[1], taken[2]


def _position(words: Column) -> Column:
    """The training time, 0 to 1, at which a source's cumulative demand reaches ``words``.

    The demand is the integral of a weight that changes in a straight line from
    ``first`` to ``last``: ``target * (first * t + (last - first) * t * t / 2)``.
    """
    share, slope = words / F.col("target"), F.col("last") - F.col("first")
    return 2 * share / (F.col("first") + F.sqrt(F.greatest(F.lit(0.0), F.col("first") ** 2 + 2 * slope * share)))


def plan_mix(documents: DataFrame, *, seed: int = 0) -> DataFrame:
    """How often and when training reads each document.

    Reads ``doc_id``, ``source`` and ``text``.  A source's documents queue up in
    a random but repeatable order, again and again; each source takes words
    from the front of its queue until its target is met, so the last document
    may be taken in part.  Returns one row per input row: ``doc_id``, ``size``
    (words), ``source_size``, ``target``, ``taken`` (words, repeats counted),
    ``positions`` (training time of each reading, 0 to 1) and ``text_hash``.

    Null sources are one source, last in order.  Documents without words are
    taken with 0 words and have no position.  Repeated rows queue one by one.
    """
    rows = materialize(
        documents.select(
            F.col("doc_id").cast("long"), F.col("source").cast("string"), count_words(F.col("text")).alias("size"),
            F.xxhash64("text").alias("text_hash"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"),
        )
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rising = F.col("weight") == max(WEIGHTS)
    targets = source_targets(sizes).select(
        "source", "source_size", "target",
        F.when(rising, RISING[0]).otherwise(FADING[0]).alias("first"), F.when(rising, RISING[1]).otherwise(FADING[1]).alias("last"),
    )
    # Two levels of sums, so that no task adds up a whole source.
    runs = max(1, -(-rows.count() // ROWS_PER_RUN))
    rows = rows.withColumn("run", F.pmod("draw", F.lit(runs)))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "run").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("run").alias("in_run"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    before = Window.partitionBy("source", "run").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    queued = (
        rows.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("in_run")))
        .withColumn("start", F.col("start") + F.col("within"))
        .drop("of", "within")
        .join(small_enough(materialize(targets.withColumnRenamed("source", "of"))), F.col("source").eqNullSafe(F.col("of")))
    )
    words = F.round("target").cast("long")
    passes = [F.col("start") + F.col("source_size") * n for n in range(MOST_PASSES)]
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), words - p)) for p in passes), F.lit(0))
    positions = F.filter(F.array(*[F.when((p < words) & (F.col("size") > 0), _position(p)) for p in passes]), lambda p: p.isNotNull())
    return queued.select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), positions.alias("positions"), "text_hash"
    )


def _first_words(text: Column, words: Column) -> Column:
    """The text up to the end of so many words."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = text.rlike(r"^[\x20\x09-\x0D]").cast("long")
    return F.array_join(F.slice(pieces, F.lit(1), (words + leading).cast("int")), "")


def mixed_documents(documents: DataFrame, *, seed: int = 0) -> DataFrame:
    """The documents in training order, with repeats; the columns stay as they are.

    A document that is taken in part keeps its first words only.  Documents
    that the mix does not take, and those without words, are left out.  Rows
    that share doc_id and text are read as often as the one of them that is
    read most.
    """
    plan = (
        plan_mix(documents, seed=seed)
        .filter("taken > 0")
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(F.max(F.struct("taken", "size", "positions")).alias("plan"))
    )
    key = F.struct(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"))
    keyed = documents.select(F.struct(*documents.columns).alias("row"), key.alias("key"))
    readings = keyed.join(small_enough(materialize(plan)), "key").select(
        "row", F.col("plan.size").alias("size"), F.col("plan.taken").alias("taken"), F.posexplode("plan.positions").alias("nth", "position")
    )
    left = F.col("taken") - F.col("nth") * F.col("size")
    text = F.when(left < F.col("size"), _first_words(F.col("row.text"), left)).otherwise(F.col("row.text"))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return readings.orderBy("position", "row.doc_id").select(*columns)
