"""Jobs for model inputs, evaluation, training, scoring and advice.

Several evaluation and advice jobs have a stand-in score, so that their rules
can be checked exactly without a trained model: the feed's upstream
``auto_approve_score`` as approval probability, and each procedure's
historical reason shares as reason probabilities.  The jobs that train and
score use the real models of the stored bundle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from priorsight.functions.exprs import APPROVED, DENIED, PENDING, pct_half_up
from priorsight.ml import advice, features, metrics, models, splits
from priorsight.ml.backtest import backtest
from priorsight.operators.marts import top_denial_reason
from priorsight.plans.inputs import current, table
from priorsight.plans.sqltext import CURRENT, count_when, pct, strip
from priorsight.session import job_dir, materialize

TRAIN_REQUEST_COLUMNS = ["request_id", "payer_id", "procedure_code", "status", "is_urgent", "submitted_at", "denial_reason_code"]


# ------------------------------------------------------------------ inputs


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_set(
        current(spark, data_dir, TRAIN_REQUEST_COLUMNS),
        table(spark, data_dir, "payers"),
        table(spark, data_dir, "procedures"),
    )


def dictionaries(spark: SparkSession, data_dir: str, train: DataFrame | None = None) -> DataFrame:
    train = training(spark, data_dir) if train is None else train
    return materialize(features.label_dictionaries(features.usable_rows(train)))


def feature_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training set, dictionaries, feature rows carrying denial_reason_code)."""
    train = training(spark, data_dir)
    dicts = dictionaries(spark, data_dir, train)
    return train, dicts, features.request_features(train, dicts, carry=("denial_reason_code",))


def run_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided current requests with payer and procedure attributes and the label."""
    return training(spark, data_dir)


def run_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten numeric features and the label of every usable training row."""
    return feature_rows(spark, data_dir)[2].drop("denial_reason_code")


def run_label_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-to-code dictionaries for payers, procedures, specialties and reasons."""
    return features.label_dictionaries(features.usable_rows(training(spark, data_dir)))


def run_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and approval rate of the approval training set."""
    requests = current(spark, data_dir, ["request_id", "status", "created_at"])
    agg = requests.where(F.col("status").isin(APPROVED, DENIED)).agg(
        F.count(F.lit(1)).alias("decided_rows"), F.count_if(F.col("status") == APPROVED).alias("approved_rows")
    )
    return agg.withColumn("approval_rate_pct", pct_half_up(F.col("approved_rows"), F.col("decided_rows"), 1))


def run_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the feature rows, exact within each class."""
    return splits.stratified_split(run_request_features(spark, data_dir), "target", 0.2, models.SEED)


def run_balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights balancing approved and denied rows of the training part."""
    return splits.balanced_weights(run_stratified_split(spark, data_dir))


def reason_split(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dicts, feats = feature_rows(spark, data_dir)
    return models.reason_rows(feats, dicts.where(F.col("dictionary") == "reason").select("value", "code"))


def run_reason_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denied feature rows with their reason label and an unstratified 80/20 split."""
    return reason_split(spark, data_dir).select("request_id", "reason_label", "is_test")


# -------------------------------------------------- rules on stand-in scores


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report at the 0.5 cut, with the feed's upstream score as approval probability."""
    scored = current(spark, data_dir, ["status", "auto_approve_score"]).where(F.col("status").isin("approved", "denied")).select(
        (F.col("status") == "approved").cast("int").alias("target"),
        (F.col("auto_approve_score") >= 0.5).cast("int").alias("prediction"),
    )
    return metrics.classification_report(scored)


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the upstream score against the approval label."""
    scored = current(spark, data_dir, ["status", "auto_approve_score"]).where(
        F.col("status").isin("approved", "denied")
    ).select((F.col("status") == "approved").cast("int").alias("target"), "auto_approve_score")
    return metrics.roc_auc(scored, "auto_approve_score")


def run_reason_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1 accuracy of predicting each denial's reason by its procedure's top reason."""
    reqs = current(spark, data_dir, ["procedure_code", "status", "denial_reason_code"])
    top = top_denial_reason(reqs).select("procedure_code", F.col("top_denial_reason").alias("predicted"))
    denied = reqs.where(F.col("status") == DENIED).select(
        "procedure_code", F.coalesce("denial_reason_code", F.lit(features.UNKNOWN_REASON)).alias("actual")
    )
    return metrics.top1_accuracy(denied.join(top, "procedure_code", "left"), "predicted", "actual")


def stand_in_top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = current(spark, data_dir, ["procedure_code", "status", "denial_reason_code"])
    shares = advice.reason_shares_by_procedure(reqs)
    return advice.top_reason_risks_from_shares(table(spark, data_dir, "auth_candidates"), shares, 3)


def run_top_reason_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three likeliest denial reasons per candidate from its procedure's denial history."""
    return stand_in_top_reasons(spark, data_dir)


def run_reason_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable label and severity grade of each likely reason."""
    return advice.reason_severity(stand_in_top_reasons(spark, data_dir), table(spark, data_dir, "denial_reasons"))


def run_approval_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict band and truncated percentages for pending requests' upstream scores."""
    pending = current(spark, data_dir, ["status", "auto_approve_score"]).where(F.col("status") == PENDING)
    return advice.approval_verdict(pending.withColumnRenamed("auto_approve_score", "approval_probability"))


def run_suggested_actions(spark: SparkSession, data_dir: str, slow_hours: float = 72.0) -> DataFrame:
    """Ordered preparation steps per candidate."""
    top1 = stand_in_top_reasons(spark, data_dir).where(F.col("rank") == 1)
    return advice.suggested_actions(
        table(spark, data_dir, "auth_candidates"),
        top1,
        table(spark, data_dir, "procedures"),
        table(spark, data_dir, "payers"),
        slow_hours,
    )


def run_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display line per candidate request."""
    return advice.request_summary(
        table(spark, data_dir, "auth_candidates"), table(spark, data_dir, "payers"), table(spark, data_dir, "procedures")
    )


def run_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten model features of each candidate, with fallbacks for unseen values."""
    return features.scoring_features(
        table(spark, data_dir, "auth_candidates"),
        dictionaries(spark, data_dir),
        table(spark, data_dir, "payers"),
        table(spark, data_dir, "procedures"),
    )


# ------------------------------------------------------------------ models


APPROVAL_REPORT, REASON_REPORT = "approval_report", "reason_report"


def bundle_dir(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, data_dir, "model_bundle")


def run_train_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the approval forest, evaluate it on the stratified hold-out, store the bundle part."""
    _, dicts, feats = feature_rows(spark, data_dir)
    feats = materialize(feats.drop("denial_reason_code"))
    model, report = models.train_approval(feats)
    out = bundle_dir(spark, data_dir)
    _forget(spark, data_dir)
    lookups = features.payer_lookup(table(spark, data_dir, "payers")), features.procedure_lookup(table(spark, data_dir, "procedures"))
    models.save_approval_part(out, model, dicts, *lookups)
    return models.save_report(report, out, APPROVAL_REPORT)


def run_train_reason_model(spark: SparkSession, data_dir: str, params: models.ReasonParams = models.ReasonParams()) -> DataFrame:
    """Train the multiclass reason model on denied rows and store it with its report."""
    _, dicts, feats = feature_rows(spark, data_dir)
    rows = materialize(models.reason_rows(feats, dicts.where(F.col("dictionary") == "reason").select("value", "code")))
    labels = [r["value"] for r in dicts.where(F.col("dictionary") == "reason").orderBy("code").collect()]
    model = models.train_reason(rows, len(labels), params)
    out = bundle_dir(spark, data_dir)
    _forget(spark, data_dir)
    models.save_reason_part(spark, out, model, labels)
    return models.save_report(models.reason_report(rows, model, labels), out, REASON_REPORT)


def run_backtest_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well does the approval model, trained on the past alone, forecast each month?"""
    return backtest(training(spark, data_dir))


# Bundles loaded in this process, per Spark application and bundle folder.
# Training jobs drop their folder's entry when they rewrite the bundle.
_LOADED: dict[tuple[str, str], models.ModelBundle] = {}


def _forget(spark: SparkSession, data_dir: str) -> None:
    _LOADED.pop((spark.sparkContext.applicationId, bundle_dir(spark, data_dir)), None)


def ensure_bundle(spark: SparkSession, data_dir: str) -> models.ModelBundle:
    """The stored bundle for this input, training whichever part is missing."""
    out = bundle_dir(spark, data_dir)
    key = (spark.sparkContext.applicationId, out)
    if key in _LOADED:
        return _LOADED[key]
    if not models.has_part(spark, out, APPROVAL_REPORT):
        run_train_approval_model(spark, data_dir)
    if not models.has_part(spark, out, REASON_REPORT):
        run_train_reason_model(spark, data_dir)
    _LOADED[key] = models.load_bundle(spark, out)
    return _LOADED[key]


def run_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of the ten features in the approval model, ranked."""
    bundle = ensure_bundle(spark, data_dir)
    values = bundle.approval.featureImportances.toArray().tolist()
    rows = [(name, float(values[i]), i) for i, name in enumerate(bundle.features)]
    df = spark.createDataFrame(rows, "feature string, importance double, listed int")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), "listed"))
    return df.select("feature", "importance", rank.alias("rank"))


def run_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval probability, denial risk and every reason's probability per candidate."""
    return models.score(ensure_bundle(spark, data_dir), table(spark, data_dir, "auth_candidates"))


def scored_candidates(scored: DataFrame) -> DataFrame:
    """Verdict, percentages and the three likeliest reasons, computed row by row."""
    verdict = advice.verdict_columns(F.col("approval_probability"))
    top = advice.top_reasons_array("reason_probabilities", 3)
    return scored.select(
        "request_id",
        "approval_probability",
        verdict["approval_pct"].alias("approval_pct"),
        verdict["denial_pct"].alias("denial_pct"),
        verdict["verdict"].alias("verdict"),
        *[top[i]["reason_code"].alias(f"reason_{i + 1}") for i in range(3)],
    )


def run_score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate with the stored models and store the result."""
    out = job_dir(spark, data_dir, "scored_candidates")
    scored_candidates(run_score_requests(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bundle, reload it, and compare candidate scores before and after."""
    bundle = ensure_bundle(spark, data_dir)
    copy_dir = job_dir(spark, data_dir, "model_bundle_copy")
    models.save_bundle(spark, bundle, copy_dir)
    return compare_bundles(bundle, models.load_bundle(spark, copy_dir), table(spark, data_dir, "auth_candidates"))


def compare_bundles(bundle: models.ModelBundle, other: models.ModelBundle, candidates: DataFrame) -> DataFrame:
    """Per candidate, whether two bundles score alike, each with its own dictionaries and lookups."""
    before = models.score(bundle, candidates).select(
        "request_id", F.col("approval_probability").alias("p0"), advice.top_reasons_array().alias("r0")
    )
    after = models.score(other, candidates).select(
        "request_id", F.col("approval_probability").alias("p1"), advice.top_reasons_array().alias("r1")
    )
    both = before.join(after, "request_id", "full")
    return both.select(
        "request_id",
        F.coalesce(F.col("p0") == F.col("p1"), F.lit(False)).alias("same_approval"),
        F.coalesce(F.col("r0").eqNullSafe(F.col("r1")), F.lit(False)).alias("same_reasons"),
    )


# ------------------------------------------------------------ SQL statements

_TRAIN = f"""
WITH {CURRENT},
train AS (
  SELECT c.request_id, c.payer_id, c.procedure_code, {strip('pr.specialty')} AS specialty, c.is_urgent,
         pr.high_denial, p.avg_response_hrs, p.base_denial_rate, c.submitted_at, c.denial_reason_code,
         CAST(c.status = 'approved' AS INTEGER) AS target
  FROM cur c LEFT JOIN payers p ON c.payer_id = p.payer_id
  LEFT JOIN procedures pr ON c.procedure_code = pr.procedure_code
  WHERE c.status IN ('approved', 'denied')
),
usable AS (
  SELECT * FROM train WHERE payer_id IS NOT NULL AND procedure_code IS NOT NULL AND specialty IS NOT NULL
    AND high_denial IS NOT NULL AND avg_response_hrs IS NOT NULL AND base_denial_rate IS NOT NULL
    AND submitted_at IS NOT NULL
),
dicts AS (
  SELECT dictionary, value, CAST(row_number() OVER (PARTITION BY dictionary ORDER BY value) - 1 AS INTEGER) AS code
  FROM (
    SELECT DISTINCT 'payer' AS dictionary, payer_id AS value FROM usable
    UNION SELECT DISTINCT 'procedure', procedure_code FROM usable
    UNION SELECT DISTINCT 'specialty', specialty FROM usable
    UNION SELECT DISTINCT 'reason', coalesce(denial_reason_code, 'UNKNOWN') FROM usable WHERE target = 0
  )
)"""

TRAINING_SET_SQL = f"{_TRAIN} SELECT * FROM train"

LABEL_DICTIONARIES_SQL = f"{_TRAIN} SELECT * FROM dicts"

_CAL = """CAST(hour(submitted_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       CAST(isodow(submitted_at AT TIME ZONE 'UTC') - 1 AS INTEGER) AS day_of_week,
       CAST(isodow(submitted_at AT TIME ZONE 'UTC') - 1 >= 5 AS INTEGER) AS is_weekend"""

REQUEST_FEATURES_SQL = f"""{_TRAIN}
SELECT u.request_id, dp.code AS payer_encoded, dr.code AS procedure_encoded, ds.code AS specialty_encoded,
       CAST(u.is_urgent AS INTEGER) AS is_urgent, CAST(u.high_denial AS INTEGER) AS high_denial,
       u.avg_response_hrs, u.base_denial_rate, {_CAL}, u.target
FROM usable u
JOIN dicts dp ON dp.dictionary = 'payer' AND dp.value = u.payer_id
JOIN dicts dr ON dr.dictionary = 'procedure' AND dr.value = u.procedure_code
JOIN dicts ds ON ds.dictionary = 'specialty' AND ds.value = u.specialty
"""

LABEL_BALANCE_SQL = f"""{_TRAIN}
SELECT count(*) AS decided_rows, {count_when('target = 1')} AS approved_rows,
       {pct(count_when('target = 1'), 'count(*)', 1)} AS approval_rate_pct
FROM train
"""

SCORING_FEATURES_SQL = f"""{_TRAIN}
SELECT a.request_id,
       coalesce(dp.code, 0) AS payer_encoded, coalesce(dr.code, 0) AS procedure_encoded,
       coalesce(ds.code, 0) AS specialty_encoded,
       CAST(a.is_urgent AS INTEGER) AS is_urgent, coalesce(CAST(pr.high_denial AS INTEGER), 0) AS high_denial,
       coalesce(p.avg_response_hrs, 72.0) AS avg_response_hrs, coalesce(p.base_denial_rate, 0.20) AS base_denial_rate,
       {_CAL.replace('submitted_at', 'a.submitted_at')}
FROM auth_candidates a
LEFT JOIN payers p ON a.payer_id = p.payer_id
LEFT JOIN procedures pr ON a.procedure_code = pr.procedure_code
LEFT JOIN dicts dp ON dp.dictionary = 'payer' AND dp.value = a.payer_id
LEFT JOIN dicts dr ON dr.dictionary = 'procedure' AND dr.value = a.procedure_code
LEFT JOIN dicts ds ON ds.dictionary = 'specialty'
     AND ds.value = CASE WHEN pr.procedure_code IS NULL THEN 'Primary Care' ELSE {strip('pr.specialty')} END
"""

_F1 = "CASE WHEN {p} + {r} = 0 THEN 0.0 ELSE 2.0 * {p} * {r} / ({p} + {r}) END"

CLASSIFICATION_REPORT_SQL = f"""
WITH {CURRENT},
s AS (SELECT CAST(status = 'approved' AS INTEGER) AS y, CAST(auto_approve_score >= 0.5 AS INTEGER) AS p
      FROM cur WHERE status IN ('approved', 'denied')),
c AS (SELECT {count_when('y = 1 AND p = 1')} AS tp1, {count_when('p = 1')} AS pred1, {count_when('y = 1')} AS act1,
             {count_when('y = 0 AND p = 0')} AS tp0, {count_when('p = 0')} AS pred0, {count_when('y = 0')} AS act0,
             count(*) AS n FROM s),
m AS (SELECT *,
        CASE WHEN pred0 = 0 THEN 0.0 ELSE CAST(tp0 AS DOUBLE) / pred0 END AS p0,
        CASE WHEN act0 = 0 THEN 0.0 ELSE CAST(tp0 AS DOUBLE) / act0 END AS r0,
        CASE WHEN pred1 = 0 THEN 0.0 ELSE CAST(tp1 AS DOUBLE) / pred1 END AS p1,
        CASE WHEN act1 = 0 THEN 0.0 ELSE CAST(tp1 AS DOUBLE) / act1 END AS r1,
        CAST(tp0 + tp1 AS DOUBLE) / n AS acc FROM c WHERE n > 0),
f AS (SELECT *, {_F1.format(p='p0', r='r0')} AS f0, {_F1.format(p='p1', r='r1')} AS f1 FROM m)
SELECT 'denied' AS label, p0 AS precision, r0 AS recall, f0 AS f1, act0 AS support FROM f
UNION ALL SELECT 'approved', p1, r1, f1, act1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', (p0 * act0 + p1 * act1) / n, (r0 * act0 + r1 * act1) / n,
                 (f0 * act0 + f1 * act1) / n, n FROM f
"""

ROC_AUC_SQL = f"""
WITH {CURRENT},
s AS (SELECT auto_approve_score AS s, {count_when("status = 'approved'")} AS pos,
             {count_when("status = 'denied'")} AS neg
      FROM cur WHERE status IN ('approved', 'denied') GROUP BY 1),
w AS (SELECT pos, neg, sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - neg AS below FROM s),
t AS (SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
             sum(CAST(pos AS HUGEINT) * (2 * below + neg)) AS twice_wins FROM w)
SELECT positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN CAST(twice_wins AS DOUBLE) / (CAST(2 AS DOUBLE) * CAST(positives AS DOUBLE) * CAST(negatives AS DOUBLE))
       END AS auc
FROM t
"""

REASON_ACCURACY_SQL = f"""
WITH {CURRENT},
c AS (SELECT procedure_code, denial_reason_code, count(*) AS n FROM cur WHERE denial_reason_code IS NOT NULL GROUP BY ALL),
top AS (SELECT procedure_code, denial_reason_code AS predicted FROM c
        QUALIFY row_number() OVER (PARTITION BY procedure_code ORDER BY n DESC, denial_reason_code) = 1),
d AS (SELECT cur.procedure_code, coalesce(denial_reason_code, 'UNKNOWN') AS actual, top.predicted
      FROM cur LEFT JOIN top ON cur.procedure_code = top.procedure_code WHERE status = 'denied')
SELECT count(*) AS rows, {count_when('predicted = actual')} AS correct,
       {pct(count_when('predicted = actual'), 'count(*)', 1)} AS accuracy_pct
FROM d
"""

_SHARES = f"""
WITH {CURRENT},
c AS (SELECT procedure_code, coalesce(denial_reason_code, 'UNKNOWN') AS reason_code, count(*) AS n
      FROM cur WHERE status = 'denied' GROUP BY ALL),
sh AS (SELECT procedure_code, reason_code, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY procedure_code) AS probability FROM c),
top AS (SELECT *, CAST(row_number() OVER (PARTITION BY procedure_code ORDER BY probability DESC, reason_code) AS INTEGER) AS rank
        FROM sh QUALIFY rank <= 3),
risks AS (SELECT a.request_id, top.rank, top.reason_code, top.probability
          FROM auth_candidates a JOIN top ON a.procedure_code = top.procedure_code)"""

TOP_REASON_RISKS_SQL = f"{_SHARES} SELECT * FROM risks"

REASON_SEVERITY_SQL = f"""{_SHARES}
SELECT r.request_id, r.rank, r.reason_code, coalesce(d.reason_label, r.reason_code) AS reason_label,
       CAST(floor(r.probability * 100) AS INTEGER) AS pct,
       CASE WHEN floor(r.probability * 100) > 40 THEN 'high' WHEN floor(r.probability * 100) > 20 THEN 'medium'
            ELSE 'low' END AS severity
FROM risks r LEFT JOIN denial_reasons d ON r.reason_code = d.reason_code
"""

APPROVAL_VERDICT_SQL = f"""
WITH {CURRENT}
SELECT request_id, auto_approve_score AS approval_probability,
       CAST(floor(CAST(auto_approve_score AS DECIMAL(18, 4)) * 100) AS INTEGER) AS approval_pct,
       CAST(floor((1 - CAST(auto_approve_score AS DECIMAL(18, 4))) * 100) AS INTEGER) AS denial_pct,
       CASE WHEN CAST(auto_approve_score AS DECIMAL(18, 4)) >= 0.70 THEN 'likely'
            WHEN CAST(auto_approve_score AS DECIMAL(18, 4)) >= 0.47 THEN 'borderline'
            ELSE 'high_risk' END AS verdict
FROM cur WHERE status = 'pending'
"""

SUGGESTED_ACTIONS_SQL = f"""{_SHARES},
acts AS (
  SELECT a.request_id, list_filter([
      CASE WHEN pr.high_denial THEN 'attach_prior_treatment_records' END,
      CASE WHEN t.reason_code = 'MEDICAL_NECESSITY' THEN 'physician_necessity_letter' END,
      CASE WHEN t.reason_code = 'STEP_THERAPY' THEN 'document_prior_treatments' END,
      CASE WHEN t.reason_code = 'MISSING_DOCS' THEN 'attach_labs_imaging_referrals' END,
      CASE WHEN p.avg_response_hrs > 72 THEN 'flag_sla_monitoring' END,
      CASE WHEN a.is_urgent THEN 'state_urgency' END], lambda x: x IS NOT NULL) AS l
  FROM auth_candidates a
  LEFT JOIN procedures pr ON a.procedure_code = pr.procedure_code
  LEFT JOIN payers p ON a.payer_id = p.payer_id
  LEFT JOIN (SELECT request_id, reason_code FROM risks WHERE rank = 1) t ON a.request_id = t.request_id
),
l2 AS (SELECT request_id, CASE WHEN len(l) = 0 THEN ['proceed'] ELSE l END AS l FROM acts)
SELECT request_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS action FROM l2
"""

REQUEST_SUMMARY_SQL = f"""
SELECT a.request_id,
       coalesce(nullif({strip('a.patient_name')}, ''), a.patient_id, '-') AS patient_display,
       {strip('p.payer_name')} AS payer_name, a.procedure_code, {strip('pr.description')} AS procedure_description,
       CASE WHEN a.is_urgent THEN 'Expedited' ELSE 'Standard' END AS urgency_type,
       CASE WHEN a.is_urgent THEN 24 ELSE 72 END AS sla_limit_hours,
       a.submitted_at + to_hours(CASE WHEN a.is_urgent THEN 24 ELSE 72 END) AS deadline,
       p.avg_response_hrs AS payer_avg_response_hrs
FROM auth_candidates a
LEFT JOIN payers p ON a.payer_id = p.payer_id
LEFT JOIN procedures pr ON a.procedure_code = pr.procedure_code
"""

