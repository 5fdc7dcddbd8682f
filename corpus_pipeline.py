"""From raw documents to token ids in five stages, each stored before the next one reads it.

1. ``quality``: documents that the quality classifier finds poor go.
2. ``near_duplicates``: one document of each group of near copies stays.
3. ``repeated_strings``: strings of 200 bytes that occur more than once are cut out.
4. ``source_mix``: sources are mixed to their target weights, in training order.
5. ``piece_ids``: texts become ids of a SentencePiece vocabulary.

``run(spark, data_dir)`` applies them to ``documents.parquet`` in ``data_dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorsight.llm import minhash, mixing, pieces, quality, suffixes
from priorsight.llm.queries import piece_model
from priorsight.llm.sizes import small_enough
from priorsight.session import materialize, shared_dir


def keep_good_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps, with their columns as they are."""
    return docs.filter(quality.fit_quality(docs)(F.col("text")) <= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows repeated in full leave one row."""
    found = minhash.near_duplicates(docs)
    kept = materialize(found.filter("kept").groupBy("doc_id", "text_hash").count())
    key = [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")]
    chosen = docs.select(F.struct(*docs.columns).alias("row"), *key).join(small_enough(kept), ["doc_id", "text_hash"])
    once = chosen.filter("count = 1").select("row.*")
    return once.unionByName(chosen.filter("count > 1").dropDuplicates(["doc_id", "text_hash"]).select("row.*"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the strings that occur more than once; documents with nothing left go."""
    return _resized(suffixes.without_repeated_strings(docs)).filter("text is null or text <> ''")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's target asks."""
    return _resized(mixing.mixed_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every reading of a document."""
    return pieces.encode_documents(docs, piece_model()).select("doc_id", "ids")


def _resized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_strings", cut_repeated_strings),
    ("source_mix", mix_sources),
    ("piece_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages; their results are stored in a new folder below the session's shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    target = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
