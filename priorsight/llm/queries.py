"""Jobs of ``(spark, data_dir)`` that apply the operators to whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priorsight.llm import (
    filteraudit,
    minhash,
    mixing,
    neighbours,
    pieces,
    quality,
    secretscan,
    sharding,
    spellings,
    suffixes,
    urlfilter,
    vectordedup,
)

#: Address rules of the page filter; the longest that fits decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def run_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once strings of 200 bytes that occur elsewhere are cut out?"""
    cut = suffixes.remove_repeated_strings(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document does the training mix take, and when?  In order of the first reading."""
    plan = mixing.plan_mix(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(F.get("positions", F.lit(0)), "doc_id")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other by 4-word shingles, and which one of each group stays?"""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), width=4)


def run_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its text."""
    model = piece_model()
    encoded = pieces.decode_documents(pieces.encode_documents(_table(spark, data_dir, "documents"), model), model)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards of near equal bytes, equal texts together."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def run_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are well-formed prose, judged by a classifier learnt from heuristics?"""
    return quality.judge_quality(_table(spark, data_dir, "documents"))


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vectors of a label are near copies of each other, and which one of each group stays?"""
    return vectordedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), cosine=0.98)


def run_page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page addresses may be crawled, by rules and by the words in them?"""
    return urlfilter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def token_ranks(path: str | None = None) -> bytes:
    """A vocabulary in tiktoken's format; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


def run_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do documents hold passwords, keys and other secrets?  ``base_sha256`` is the digest of the spans found by pattern."""
    found = secretscan.find_secrets(_table(spark, data_dir, "documents"), token_ranks())

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in secretscan.KINDS]
    patterns = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts[:3], F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[3])


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each of five text filters remove, by language and for every order in which they could run?"""
    judged = filteraudit.judge_texts(_table(spark, data_dir, "documents")).withColumnRenamed("lang", "part")
    return filteraudit.audit_filters(judged, _table(spark, data_dir, "labels"))


def run_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words are rare spellings of a frequent one?  One word in 31 is mistyped first, to have known slips."""
    words = spellings.count_words(_table(spark, data_dir, "documents"), slips=31)
    return spellings.group_spellings(words)
