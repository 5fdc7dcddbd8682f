"""Approval and denial-reason models, their bundle, and batch scoring.

The approval model is a random forest over the ten features with
class-balanced weights.  The reason model is multiclass gradient boosting,
built as one boosted binary model per reason whose margins are turned into
probabilities that sum to 1.  Training input is hash-partitioned on the
request id and sorted within partitions before fitting, so a rerun over the
same rows reproduces the same models.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    OneVsRestModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorsight.functions.exprs import pct_half_up
from priorsight.ml.features import FEATURES, UNKNOWN_REASON, scoring_features
from priorsight.ml.metrics import classification_report, roc_auc
from priorsight.ml.splits import balanced_weights, exact_split
from priorsight.operators.joins import checked_broadcast
from priorsight.session import materialize

SEED = 42


@dataclass(frozen=True)
class ApprovalParams:
    num_trees: int = 200
    max_depth: int = 8
    min_instances_per_node: int = 20
    feature_subset: str = "sqrt"
    seed: int = SEED
    # Each partition ships split statistics for every open node per tree level, so
    # partitions should be large; measured best near one partition per core at 25,000 rows.
    rows_per_partition: int = 25_000
    # More of them only ship more statistics, so from here on partitions grow, up to a size that fits in memory.
    enough_partitions: int = 48
    most_rows_per_partition: int = 250_000
    # Remembering every row's node in every tree halves the time but takes 4 bytes for each of them,
    # so beyond this many rows nodes are looked up from the root again.  The trees are the same.
    most_rows_with_nodes: int = 5_000_000


@dataclass(frozen=True)
class ReasonParams:
    stages: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    seed: int = SEED
    # Binary models fitted at once; None fits every reason's model concurrently.
    parallelism: int | None = None
    # Each boosting stage runs several small jobs: few partitions keep that overhead low.
    rows_per_partition: int = 500_000


def assemble(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def ordered_for_training(df: DataFrame, partitions: int, keys: Sequence[str] = ("request_id",)) -> DataFrame:
    """Fixed hash partitioning and in-partition order, so fitting is repeatable."""
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def _partitions(n: int, rows_per_partition: int, enough: int | None = None, most_rows: int | None = None) -> int:
    """Training partitions from the row count alone, so reruns see the same layout.

    Above ``enough`` partitions they hold up to ``most_rows`` rows each.
    """
    wanted = max(1, -(-n // rows_per_partition))
    return max(min(wanted, enough), -(-n // most_rows)) if enough and most_rows else wanted


def approval_probability(
    model: RandomForestClassificationModel, rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Adds ``approval_probability``, the model's probability of class 1 (approved)."""
    scored = model.transform(assemble(rows, features))
    return scored.withColumn("approval_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def fit_approval(rows: DataFrame, params: ApprovalParams = ApprovalParams()) -> RandomForestClassificationModel:
    """Fit the approval forest on the feature rows that are not marked ``is_test``."""
    weights = balanced_weights(rows)
    # One row per class (two at most): small by construction.
    train = rows.where(~F.col("is_test")).join(F.broadcast(weights.select("target", "weight")), "target")
    n = train.count()
    partitions = _partitions(n, params.rows_per_partition, params.enough_partitions, params.most_rows_per_partition)
    train = assemble(ordered_for_training(train, partitions)).persist()
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="target",
        weightCol="weight",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_instances_per_node,
        featureSubsetStrategy=params.feature_subset,
        cacheNodeIds=n <= params.most_rows_with_nodes,
        seed=params.seed,
    )
    model = forest.fit(train)
    train.unpersist()
    return model


def train_approval(features: DataFrame, params: ApprovalParams = ApprovalParams()):
    """Fit the approval forest on a stratified 80 % and evaluate it on the rest.

    Returns ``(model, report)``; ``report`` has one row per metric.
    """
    # Stored once: fitting, weights and every metric read the same split rows.
    rows = materialize(exact_split(features, "request_id", ["target"], 0.2, params.seed))
    model = fit_approval(rows, params)
    test = approval_probability(model, rows.where(F.col("is_test"))).persist()
    report = materialize(approval_report(rows, test))
    test.unpersist()
    return model, report


def approval_report(rows: DataFrame, test: DataFrame) -> DataFrame:
    """rows_train, rows_test, roc_auc, accuracy and per-class metrics at the 0.5 cut."""
    predicted = test.withColumn("prediction", (F.col("approval_probability") >= 0.5).cast("int"))
    cls = classification_report(predicted)
    auc = roc_auc(test, "approval_probability")
    sizes = rows.agg(
        F.count_if(~F.col("is_test")).cast("double").alias("rows_train"),
        F.count_if(F.col("is_test")).cast("double").alias("rows_test"),
    )
    per_class = cls.where(F.col("label").isin("denied", "approved"))
    metric_rows = per_class.select(
        F.explode(
            F.array(
                F.struct(F.concat(F.lit("precision_"), "label").alias("metric"), F.col("precision").alias("value")),
                F.struct(F.concat(F.lit("recall_"), "label").alias("metric"), F.col("recall").alias("value")),
                F.struct(F.concat(F.lit("f1_"), "label").alias("metric"), F.col("f1").alias("value")),
            )
        ).alias("m")
    ).select("m.*")
    accuracy = cls.where(F.col("label") == "accuracy").select(F.lit("accuracy").alias("metric"), F.col("f1").alias("value"))
    auc_row = auc.select(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value"))
    size_rows = sizes.select(
        F.explode(
            F.array(
                F.struct(F.lit("rows_train").alias("metric"), F.col("rows_train").alias("value")),
                F.struct(F.lit("rows_test").alias("metric"), F.col("rows_test").alias("value")),
            )
        ).alias("m")
    ).select("m.*")
    return size_rows.unionByName(auc_row).unionByName(accuracy).unionByName(metric_rows)


def reason_rows(features: DataFrame, reason_dict: DataFrame, seed: int = SEED) -> DataFrame:
    """Denied feature rows (carrying denial_reason_code) with encoded label and an unstratified split."""
    denied = features.where(F.col("target") == 0)
    labelled = denied.withColumn("reason_label", F.coalesce("denial_reason_code", F.lit(UNKNOWN_REASON)))
    labelled = labelled.join(
        checked_broadcast(reason_dict.select(F.col("value").alias("reason_label"), F.col("code").alias("reason_encoded"))),
        "reason_label",
    )
    return exact_split(labelled, "request_id", (), 0.2, seed)


def reason_probabilities(
    model: OneVsRestModel, rows: DataFrame, labels: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Adds ``reason_probabilities``: reason -> probability, normalised to sum to 1.

    Each per-reason boosted model yields a margin m; its probability is
    1 / (1 + exp(-2m)), and the per-row values are divided by their sum.
    """
    scored = model.transform(assemble(rows, features))
    raw = vector_to_array("rawPrediction")
    sig = F.transform(raw, lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m)))
    total = F.aggregate(sig, F.lit(0.0), lambda acc, x: acc + x)
    probs = F.transform(sig, lambda x: x / total)
    keys = F.array(*[F.lit(v) for v in labels])
    return scored.withColumn("reason_probabilities", F.map_from_arrays(keys, probs)).drop(
        "features", "rawPrediction", "prediction"
    )


def train_reason(rows: DataFrame, n_classes: int, params: ReasonParams = ReasonParams()):
    """Fit one boosted model per reason on the training part of ``rows``.

    Every reason below ``n_classes`` gets a model, even when the training part
    happens to lack it.  Equal feature rows are fitted as one row weighted by
    their number.
    """
    reasons = [F.count_if(F.col("reason_encoded") == code).cast("double") for code in range(n_classes)]
    grouped = rows.where(~F.col("is_test")).groupBy(*FEATURES)
    counted = materialize(grouped.agg(F.count(F.lit(1)).alias("n"), F.array(*reasons).alias("by_reason")))
    train = ordered_for_training(counted, _partitions(counted.count(), params.rows_per_partition), FEATURES)
    train = assemble(train).select("features", "n", "by_reason").persist()
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=params.stages,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        seed=params.seed,
    )

    def fit(code: int) -> GBTClassificationModel:
        own = F.col("by_reason")[code]
        sides = [F.struct(F.lit(label).alias("label"), n.alias("weight")) for label, n in ((1.0, own), (0.0, F.col("n") - own))]
        return gbt.fit(train.select("features", F.inline(F.array(*sides))).where("weight > 0"))

    with ThreadPool(params.parallelism or max(1, n_classes)) as pool:
        model = OneVsRestModel(models=pool.map(inheritable_thread_target(rows.sparkSession)(fit), range(n_classes)))
    model.set(model.classifier, gbt)
    train.unpersist()
    return model


def reason_report(rows: DataFrame, model: OneVsRestModel, labels: list[str]) -> DataFrame:
    """rows_train, rows_test, n_classes and hold-out top-1 accuracy in percent (1 dp)."""
    test = reason_probabilities(model, rows.where(F.col("is_test")), labels)
    top = top_reason_expr("reason_probabilities")
    hits = test.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(top == F.col("reason_label")).alias("hit")
    )
    sizes = rows.agg(
        F.count_if(~F.col("is_test")).alias("rows_train"),
        F.count_if(F.col("is_test")).alias("rows_test"),
        F.count_distinct("reason_label").alias("n_classes"),
    )
    pairs = [("rows_train", sizes["rows_train"]), ("rows_test", sizes["rows_test"]), ("n_classes", sizes["n_classes"])]
    out = sizes.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), c.cast("double").alias("value")) for n, c in pairs])).alias("m")
    ).select("m.*")
    acc = hits.select(F.lit("accuracy_pct").alias("metric"), pct_half_up(F.col("hit"), F.col("n"), 1).alias("value"))
    return out.unionByName(acc)


def top_reason_expr(probabilities: str) -> F.Column:
    """The most probable reason of a map, ties by code."""
    entries = F.transform(
        F.map_entries(F.col(probabilities)), lambda e: F.struct((-e["value"]).alias("neg"), e["key"].alias("code"))
    )
    return F.array_min(entries)["code"]


# ---------------------------------------------------------------- bundle


@dataclass
class ModelBundle:
    """Everything needed to score: models, dictionaries, feature order, lookups.

    ``reason_labels`` names the reason model's classes in order, as it was trained.
    """

    approval: RandomForestClassificationModel
    reason: OneVsRestModel | None
    reason_labels: list[str]
    dictionaries: DataFrame
    payer_lookup: DataFrame
    procedure_lookup: DataFrame
    features: list[str]

    def candidate_features(self, candidates: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        """The model features of new requests, from the bundle's own dictionaries and lookups."""
        return scoring_features(candidates, self.dictionaries, self.payer_lookup, self.procedure_lookup, carry=carry)


def _save(table: DataFrame, bundle_dir: str, name: str) -> None:
    table.write.mode("overwrite").parquet(os.path.join(bundle_dir, name))


def _save_list(spark: SparkSession, values: Sequence[str], bundle_dir: str, name: str) -> None:
    _save(spark.createDataFrame(list(enumerate(values)), "position int, value string"), bundle_dir, name)


def _load_list(spark: SparkSession, bundle_dir: str, name: str) -> list[str]:
    return [r["value"] for r in spark.read.parquet(os.path.join(bundle_dir, name)).orderBy("position").collect()]


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def save_approval_part(
    bundle_dir: str,
    model: RandomForestClassificationModel,
    dictionaries: DataFrame,
    payer_lookup: DataFrame,
    procedure_lookup: DataFrame,
    features: Sequence[str] = FEATURES,
) -> None:
    model.write().overwrite().save(os.path.join(bundle_dir, "approval_model"))
    for name, table in (("dictionaries", dictionaries), ("payer_lookup", payer_lookup), ("procedure_lookup", procedure_lookup)):
        _save(table, bundle_dir, name)
    _save_list(dictionaries.sparkSession, features, bundle_dir, "feature_order")


def save_reason_part(spark: SparkSession, bundle_dir: str, model: OneVsRestModel, labels: Sequence[str]) -> None:
    model.write().overwrite().save(os.path.join(bundle_dir, "reason_model"))
    _save_list(spark, labels, bundle_dir, "reason_labels")


def save_report(report: DataFrame, bundle_dir: str, name: str) -> DataFrame:
    """Store a part's evaluation report, which also marks the part as complete, and read it back."""
    _save(report, bundle_dir, name)
    return report.sparkSession.read.parquet(os.path.join(bundle_dir, name))


def has_part(spark: SparkSession, bundle_dir: str, report: str) -> bool:
    """Whether the part that ends with this ``report`` was stored whole."""
    return _exists(spark, os.path.join(bundle_dir, report, "_SUCCESS"))


def save_bundle(spark: SparkSession, bundle: ModelBundle, bundle_dir: str) -> None:
    save_approval_part(
        bundle_dir, bundle.approval, bundle.dictionaries, bundle.payer_lookup, bundle.procedure_lookup, bundle.features
    )
    if bundle.reason is not None:
        save_reason_part(spark, bundle_dir, bundle.reason, bundle.reason_labels)


def load_bundle(spark: SparkSession, bundle_dir: str) -> ModelBundle:
    # Only a bundle without a reason model may lack it; one that cannot be loaded is an error.
    reason_path = os.path.join(bundle_dir, "reason_model")
    has_reason = _exists(spark, reason_path)
    return ModelBundle(
        approval=RandomForestClassificationModel.load(os.path.join(bundle_dir, "approval_model")),
        reason=OneVsRestModel.load(reason_path) if has_reason else None,
        reason_labels=_load_list(spark, bundle_dir, "reason_labels") if has_reason else [],
        dictionaries=spark.read.parquet(os.path.join(bundle_dir, "dictionaries")),
        payer_lookup=spark.read.parquet(os.path.join(bundle_dir, "payer_lookup")),
        procedure_lookup=spark.read.parquet(os.path.join(bundle_dir, "procedure_lookup")),
        features=_load_list(spark, bundle_dir, "feature_order"),
    )


def score(bundle: ModelBundle, candidates: DataFrame) -> DataFrame:
    """approval_probability, denial_risk and reason_probabilities of new requests, from the bundle alone."""
    scored = approval_probability(bundle.approval, bundle.candidate_features(candidates), bundle.features)
    if bundle.reason is not None:
        scored = reason_probabilities(bundle.reason, scored, bundle.reason_labels, bundle.features)
    else:
        scored = scored.withColumn("reason_probabilities", F.lit(None).cast("map<string,double>"))
    return scored.select(
        "request_id",
        "approval_probability",
        (F.lit(1.0) - F.col("approval_probability")).alias("denial_risk"),
        "reason_probabilities",
    )
