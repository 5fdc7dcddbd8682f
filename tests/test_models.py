"""Model properties on a small sample: probabilities, importances, bundle round trip.

A 20-tree forest and 3 boosting stages keep these tests quick; the properties
checked (ranges, sums, identical scores after reload) do not depend on size.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from priorsight.ml import features, models
from priorsight.plans import ml as ml_jobs
from priorsight.plans.inputs import table


@pytest.fixture(scope="module")
def trained(spark, sf_small):
    train, dicts, feats = ml_jobs.feature_rows(spark, sf_small)
    approval, report = models.train_approval(feats.drop("denial_reason_code"), models.ApprovalParams(num_trees=20))
    reason_dict = dicts.where(F.col("dictionary") == "reason").select("value", "code")
    rows = models.reason_rows(feats, reason_dict)
    labels = [r.value for r in reason_dict.orderBy("code").collect()]
    reason = models.train_reason(rows, len(labels), models.ReasonParams(stages=3))
    bundle = models.ModelBundle(
        approval=approval,
        reason=reason,
        reason_labels=labels,
        dictionaries=dicts,
        payer_lookup=features.payer_lookup(table(spark, sf_small, "payers")),
        procedure_lookup=features.procedure_lookup(table(spark, sf_small, "procedures")),
        features=list(features.FEATURES),
    )
    return bundle, report, rows, labels


def test_report_metrics_in_range(trained):
    _, report, _, _ = trained
    values = {r.metric: r.value for r in report.collect()}
    assert set(values) >= {"rows_train", "rows_test", "roc_auc", "accuracy", "f1_denied", "f1_approved"}
    assert all(0.0 <= v <= 1.0 for k, v in values.items() if not k.startswith("rows_"))


def test_importances_sum_to_one(trained):
    bundle, _, _, _ = trained
    values = bundle.approval.featureImportances.toArray()
    assert len(values) == 10 and abs(values.sum() - 1.0) < 1e-6 and (values >= 0).all()


def test_reason_probabilities_sum_to_one(spark, sf_small, trained):
    bundle, _, _, labels = trained
    scored = models.score(bundle, table(spark, sf_small, "auth_candidates"))
    sums = scored.select(F.aggregate(F.map_values("reason_probabilities"), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert all(abs(r.s - 1.0) < 1e-6 for r in sums.collect())
    keys = scored.select(F.map_keys("reason_probabilities").alias("k")).first().k
    assert keys == labels


def test_a_reloaded_bundle_scores_alike_and_a_damaged_one_does_not(spark, sf_small, trained):
    bundle, _, _, labels = trained
    candidates = table(spark, sf_small, "auth_candidates")
    folder = tempfile.mkdtemp(prefix="bundle-test-")
    models.save_bundle(spark, bundle, folder)
    alike = ml_jobs.compare_bundles(bundle, models.load_bundle(spark, folder), candidates).collect()
    assert len(alike) == candidates.count() and all(r.same_approval and r.same_reasons for r in alike)

    damaged = models.load_bundle(spark, folder)
    damaged.dictionaries = damaged.dictionaries.withColumn("code", F.lit(0))
    damaged.reason_labels = labels[::-1]
    differ = ml_jobs.compare_bundles(bundle, damaged, candidates).collect()
    assert not all(r.same_approval for r in differ) and not any(r.same_reasons for r in differ)


def test_training_twice_gives_the_same_report(spark, sf_small, trained):
    rows = ml_jobs.run_request_features(spark, sf_small).repartition(7)
    again = models.train_approval(rows, models.ApprovalParams(num_trees=20))[1]
    assert sorted(again.collect()) == sorted(trained[1].collect())


def test_candidate_scores_follow_their_laws(spark, sf_small, trained):
    bundle, _, _, _ = trained
    scored = ml_jobs.scored_candidates(models.score(bundle, table(spark, sf_small, "auth_candidates")))
    rows = scored.collect()
    assert len(rows) == table(spark, sf_small, "auth_candidates").count()
    for r in rows:
        assert 0.0 <= r.approval_probability <= 1.0
        assert r.approval_pct + r.denial_pct in (99, 100)
        band = "likely" if r.approval_probability >= 0.70 else "borderline" if r.approval_probability >= 0.47 else "high_risk"
        assert r.verdict == band
        reasons = [r.reason_1, r.reason_2, r.reason_3]
        assert None not in reasons and len(set(reasons)) == 3


def equal_rows(spark):
    same = {name: 1 for name in features.FEATURES}
    rows = [{**same, "hour_of_day": i % 3, "target": i % 2, "weight": 0.5, "is_test": False, "reason_encoded": i % 2} for i in range(60)]
    return spark.createDataFrame(rows)


def test_repeated_rows_give_the_same_reason_model(spark):
    frame, params = equal_rows(spark), models.ReasonParams(stages=2, max_depth=1)
    asked, given = frame.select(*features.FEATURES).distinct(), []
    for fitted in (frame, frame.unionByName(frame).unionByName(frame)):
        scored = models.reason_probabilities(models.train_reason(fitted, 3, params), asked, ["a", "b", "c"])
        given.append([list(r.reason_probabilities.values()) for r in scored.orderBy("hour_of_day").collect()])
    assert np.allclose(*given)


def test_a_long_history_is_trained_on_in_few_partitions(spark, monkeypatch):
    layouts, ordered = [], models.ordered_for_training
    monkeypatch.setattr(models, "ordered_for_training", lambda rows, n: layouts.append(n) or ordered(rows, n))
    rows = equal_rows(spark).drop("weight").withColumn("request_id", F.monotonically_increasing_id())
    for most in (60, 10):
        size = {"rows_per_partition": 1, "enough_partitions": 4, "most_rows_per_partition": most}
        models.fit_approval(rows, models.ApprovalParams(num_trees=2, max_depth=1, **size))
    assert layouts == [4, 6]


def test_remembered_nodes_leave_the_forest_as_it_is(spark):
    rows = equal_rows(spark).drop("weight").withColumn("request_id", F.monotonically_increasing_id())
    sizes = {"num_trees": 3, "max_depth": 3, "min_instances_per_node": 1}
    remembered = models.fit_approval(rows, models.ApprovalParams(**sizes))
    looked_up = models.fit_approval(rows, models.ApprovalParams(**sizes, most_rows_with_nodes=59))
    assert remembered.getCacheNodeIds() and not looked_up.getCacheNodeIds()
    assert [t.toDebugString.split("\n")[1:] for t in remembered.trees] == [t.toDebugString.split("\n")[1:] for t in looked_up.trees]
