"""Tests for model training, holdout evaluation and model persistence."""

from __future__ import annotations

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when, zip_with

from tests.compare import assert_same_rows, connect, roc_auc
from tests.meters import rows_read
from tillwatch.jobs import patrol as patrol_job
from tillwatch.jobs import training as training_job
from tillwatch.jobs.features import build_feature_store, compute_features
from tillwatch.ml import assessment, classifiers
from tillwatch.ml.model import BALANCED, LabelledExamples, FraudModel, TreeSettings
from tillwatch.ml.sampling import hold_out
from tillwatch.operators.decisions import Costs
from tillwatch.operators.features import PROFILE_FEATURES, FeatureTable, feature_names
from tillwatch.operators.metrics import METRICS
from tillwatch.operators.vocabulary import Vocabulary
from tillwatch.plans import features_sql, streams, training, updates_sql
from tillwatch.runtime.settings import BUCKET_BYTES
from tillwatch.sources.feature_store import FeatureStore
from tillwatch.sources.store import Store

STUMP = TreeSettings(max_depth=1, trees=1)

QUERIES = (
    training.train_fraud_model,
    training.boosting_loss_curve,
    training.repeated_holdout,
    training.train_boosted_trees,
    training.out_of_fold_scores,
    training.compare_classifiers,
    training.score_users,
    training.model_save_load,
    training.feature_importance,
    training.leaky_model_check,
    training.holdout_action_outcomes,
    training.patrol_users,
    training.stratified_split,
    training.stratified_folds,
    streams.stream_patrol,
)


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    """Run the queries concurrently, since a single fit on so few rows uses only one core."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            q: pool.submit(lambda q: q(spark, sample_dir).collect(), q) for q in QUERIES
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def sql(sample_dir):
    with connect(sample_dir) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def everyone(sql):
    return dict(sql(f"SELECT user_id, label FROM ({features_sql.READ_FEATURE_STORE})"))


@pytest.fixture(scope="module")
def labelled(everyone):
    return {user_id: label for user_id, label in everyone.items() if label is not None}


@pytest.fixture(scope="module")
def features(spark, awkward_dir, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("features"))
    build_feature_store(spark, awkward_dir, location, export_csv=False)
    return location


@pytest.fixture(scope="module")
def table(spark, features):
    return FeatureStore(spark, features).read().materialised()


def assert_min_auc(rows, expected_labels, min_auc):
    assert_same_rows(
        [(row.user_id, row.label) for row in rows], expected_labels.items()
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    assert roc_auc([(row.label, row.probability) for row in rows]) >= min_auc


def assert_default_actions(rows):
    for row in rows:
        assert row.action == ("LOCK_USER" if row.probability >= 0.6 else "NONE")


def expected_holdout_sizes(labelled):
    return {
        label: math.floor(n / 4 + 0.5)
        for label, n in Counter(labelled.values()).items()
    }


def test_boosted_trees_reach_min_auc_on_holdout(result, labelled):
    rows = result(training.train_boosted_trees)
    assert_min_auc(rows, labelled, 0.9)
    assert_same_rows([row[:3] for row in rows], result(training.stratified_split))
    holdout_scores = [
        (row.label, row.probability) for row in rows if row.subset == "test"
    ]
    assert Counter(label for label, _ in holdout_scores) == expected_holdout_sizes(
        labelled
    )
    assert roc_auc(holdout_scores) >= 0.85
    assert all(row.prediction == (1 if row.probability > 0.5 else -1) for row in rows)


def test_out_of_fold_scores_cover_each_labelled_user(result, labelled):
    rows = result(training.out_of_fold_scores)
    assert_min_auc(rows, labelled, 0.85)
    assert_same_rows([row[:3] for row in rows], result(training.stratified_folds))


def test_repeated_holdout(result, labelled):
    rows = result(training.repeated_holdout)
    sizes = expected_holdout_sizes(labelled)
    assert sorted(row.seed for row in rows) == [42, 52, 62]
    for row in rows:
        assert (row.tp + row.fn, row.fp + row.tn) == (sizes[1], sizes[-1])
        assert (row.test_users, row.test_fraudsters) == (sizes[1] + sizes[-1], sizes[1])
        assert row.roc_auc >= 0.85


def test_log_loss_falls_below_class_prior_baseline(result, labelled):
    rows = sorted(result(training.boosting_loss_curve))
    prior = Counter(labelled.values())[1] / len(labelled)
    best_round = min(rows, key=lambda row: row.test_loss)
    assert [row.round_no for row in rows] == list(range(1, 71))
    assert [row for row in rows if row.is_best] == [best_round]
    assert best_round.train_users + best_round.test_users == len(labelled)
    assert 0 < rows[-1].train_loss < rows[0].train_loss
    assert best_round.test_loss < -prior * math.log(prior) - (1 - prior) * math.log(
        1 - prior
    )


def test_importances_cover_all_features_and_sum_to_one(result, sql):
    rows = sorted(
        result(training.feature_importance), key=lambda r: (-r.importance, r.feature)
    )
    expected_names = sql(f"SELECT feature FROM ({features_sql.FEATURE_CLASS_CONTRAST})")
    assert_same_rows([row[:1] for row in rows], expected_names)
    assert [row.feature_rank for row in rows] == list(range(1, len(rows) + 1))
    assert sum(row.importance for row in rows) == pytest.approx(1)


def test_account_state_causes_label_leakage(result):
    variants = {row.variant: row for row in result(training.leaky_model_check)}
    assert variants["with_state"][3:] == (0, 1, 1)
    assert variants["without_state"].mistakes > 0
    assert 0.85 <= variants["without_state"].roc_auc < 1


def test_lock_action_meets_recall_and_false_positive_rate_bounds(result, labelled):
    rows = result(training.holdout_action_outcomes)
    assert len(rows) == 6
    assert {row.label: row.class_users for row in rows} == expected_holdout_sizes(
        labelled
    )
    lock_rates = {
        r.label: r.user_count / r.class_users for r in rows if r.action == "LOCK_USER"
    }
    assert lock_rates[1] >= 0.4
    assert lock_rates[-1] <= 0.05


def test_model_save_and_load_preserves_scores(result, everyone):
    rows = result(training.model_save_load)
    assert_same_rows([row[:2] for row in rows], everyone.items())
    assert all(row.probability_before == row.probability_after for row in rows)


def test_every_stored_user_gets_an_action(result, everyone):
    assert_min_auc(result(training.patrol_users), everyone, 0.9)
    assert_default_actions(result(training.patrol_users))


def test_rescoring_uses_updated_transaction_counts(result, labelled, sql):
    rows = result(training.score_users)
    counts = dict(
        sql(
            f"SELECT user_id, transaction_count FROM ({updates_sql.REFRESH_USER_STATS})"
        )
    )
    assert_min_auc(rows, {**dict.fromkeys(counts), **labelled}, 0.85)
    assert all(row.transaction_count == counts.get(row.user_id) for row in rows)


def test_streaming_scores_match_batch_scores(result, sql):
    owners = sql(
        f"SELECT user_id FROM ({updates_sql.MERGE_PAYMENT_FEED}) WHERE message_no > 0"
    )
    expected = [
        (row.user_id, row.transaction_count, row.probability)
        for row in result(training.score_users)
        if (row.user_id,) in owners
    ]
    assert_same_rows([row[:3] for row in result(streams.stream_patrol)], expected)
    assert_default_actions(result(streams.stream_patrol))


@pytest.fixture
def weights_per_fit(monkeypatch):
    """Record the row count and total weight per class for each GBTClassifier.fit call."""
    original_fit = GBTClassifier.fit
    recorded_totals = []

    def fit_and_record(estimator, df):
        totals_df = df.groupBy("label").agg(count("*"), F.sum(estimator.getWeightCol()))
        recorded_totals.append([row[1:] for row in sorted(totals_df.collect())])
        return original_fit(estimator.setMaxIter(1), df)

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_record)
    return recorded_totals


def test_balanced_class_weights_are_passed_to_estimator(
    spark, awkward_dir, weights_per_fit
):
    training.train_boosted_trees(spark, awkward_dir)
    [[(n_normal, normal_weight), (n_fraud, fraud_weight)]] = weights_per_fit
    assert n_normal > n_fraud and normal_weight == n_normal == pytest.approx(
        fraud_weight
    )


def test_deep_subsampled_fit_is_independent_of_partitioning(table):
    settings = TreeSettings(
        20, subsample=0.5, trees=3, column_share=0.4, min_leaf_users=1
    )
    models = [
        FraudModel.fit(table.with_rows(table.rows.repartition(n)), settings)
        for n in (1, 5)
    ]
    assert max(tree.depth for tree in models[0].trees.trees) > 3
    assert models[0].importances() == pytest.approx(models[1].importances())


def test_standard_classifiers_are_evaluated_on_same_holdout(result, labelled):
    rows = result(training.compare_classifiers)
    sizes = expected_holdout_sizes(labelled)
    assert sorted(row.classifier for row in rows) == sorted(
        classifiers.standard_classifiers()
    )
    for row in rows:
        assert (row.tp + row.fn, row.fp + row.tn) == (sizes[1], sizes[-1])
        assert row.matthews >= 0.25
        assert (
            row.roc_auc is None
            if row.classifier == "linear_svm"
            else row.roc_auc >= 0.85
        )


def test_evaluate_classifier_applies_sample_weights(table):
    examples_df = LabelledExamples.of(table).rows
    model = DecisionTreeClassifier(maxDepth=2).fit(examples_df)
    weighted_table = table.with_rows(table.rows.withColumn("times", lit(2.0)))
    actual = classifiers.evaluate_classifier(model, weighted_table, "times").first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    assert actual.total == 2 * examples_df.count()
    assert actual.roc_auc == pytest.approx(
        evaluator.evaluate(model.transform(examples_df))
    )


def test_model_with_top_ten_features_reaches_min_auc(spark, sample_dir, result):
    top_ten = {
        row.feature
        for row in result(training.feature_importance)
        if row.feature_rank <= 10
    }
    table = compute_features(Store(spark, sample_dir))
    share_names = feature_names(table.vocabulary)[len(PROFILE_FEATURES) :]
    top_mask = lit([name in top_ten for name in share_names])
    zeroed_cols = {name: lit(0) for name in PROFILE_FEATURES if name not in top_ten}
    df = table.rows.withColumns(
        {**zeroed_cols, "shares": zip_with(top_mask, "shares", when)}
    )
    split = hold_out(table.with_rows(df))
    model = FraudModel.fit(split.train)
    assert assessment.evaluate_model(model, split.test).first().roc_auc >= 0.85


def test_model_separates_rare_states_with_opposite_labels(spark):
    state = (
        when(col("id") < 8, "LOCKED").when(col("id") < 17, "CLOSED").otherwise("ACTIVE")
    )
    users = spark.range(12_000).select(col("id").cast("string"), state.alias("state"))
    features_df = users.select(
        col("id").alias("user_id"),
        when(col("state") == "LOCKED", 1).otherwise(-1).alias("label"),
        *[lit(0).cast(dtype).alias(name) for name, dtype in PROFILE_FEATURES.items()],
        array().cast("array<double>").alias("shares"),
    )
    split = hold_out(FeatureTable(features_df, Vocabulary(())))
    settings = replace(STUMP, min_leaf_users=1)
    rows = assessment.compare_with_user_column(
        split, users, "state", settings
    ).collect()
    assert {row.variant: row.fp + row.fn for row in rows} == {
        "with_state": 0,
        "without_state": 2,
    }
    with pytest.raises(ValueError, match="too many"):
        assessment.compare_with_user_column(
            split, users.withColumn("code", col("id")), "code"
        )


def test_single_user_decision_reads_only_one_bucket(spark, table, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES.key, 500)
    features_path = str(tmp_path / "store")
    model_path = str(tmp_path / "model")
    features_df = session.createDataFrame(table.rows.toArrow())
    store = FeatureStore.write(table.with_rows(features_df), features_path)
    FraudModel.fit(table, STUMP).save(spark, model_path)
    user_id = features_df.first().user_id
    with rows_read(session, "/features") as rows_scanned:
        decision_df = patrol_job.patrol(
            session, features_path, model_path, user_ids=user_id
        )
        assert [row.user_id for row in decision_df.collect()] == [user_id]
    assert len({path.split("/")[-2] for path in decision_df.inputFiles()}) == 1
    assert (
        store.buckets.count >= 10 and 0 < rows_scanned.value < features_df.count() / 4
    )


def test_log_losses_match_manually_computed_mean(table):
    model = FraudModel.fit(table, TreeSettings(max_depth=2, trees=2))
    rows = model.score(table.labelled()).collect()
    losses = [
        -math.log(r.probability if r.label == 1 else 1 - r.probability) for r in rows
    ]
    assert model.log_losses(table)[-1] == pytest.approx(fmean(losses))


def test_model_metrics_match_mllib_evaluators(table):
    model = FraudModel.fit(table, TreeSettings(trees=2, positive_weight=BALANCED))
    (actual,) = assessment.evaluate_model(model, table).collect()
    f1_evaluator = MulticlassClassificationEvaluator(
        metricName="fMeasureByLabel", metricLabel=1.0
    )
    exact_auc_evaluator = BinaryClassificationEvaluator(numBins=0)
    assert actual.f1_score == pytest.approx(model.measure(table, f1_evaluator))
    assert actual.roc_auc == pytest.approx(model.measure(table, exact_auc_evaluator))


def test_model_can_split_on_missing_values(table):
    total = when(
        col("label") == -1, when(col("has_email") == 1, -math.inf).otherwise(0.0)
    )
    train_table = table.labelled()
    train_table = train_table.with_rows(
        train_table.rows.withColumn("total_amount_usd", total)
    )
    model = FraudModel.fit(train_table, STUMP)
    assert model.importances()["total_amount_usd"] == 1
    assert model.score(train_table).filter("label <> prediction").count() == 0


def test_single_class_input_produces_model_without_splits(table):
    normal_users = table.with_rows(table.rows.filter("label = -1"))
    model = FraudModel.fit(normal_users, replace(STUMP, positive_weight=BALANCED))
    assert set(model.importances().values()) == {0}
    with pytest.raises(ValueError, match="0 fraudsters"):
        assessment.out_of_fold_scores(normal_users)
    with pytest.raises(ValueError, match="no labelled users"):
        FraudModel.fit(table.with_rows(table.rows.filter("label IS NULL")))


def test_decisions_use_latest_model_and_given_costs(spark, features, table, tmp_path):
    model_path = str(tmp_path / "new" / "model")
    user_id = table.rows.first().user_id
    with pytest.raises(FileNotFoundError):
        patrol_job.patrol(spark, features, model_path)
    training_job.fit_model(spark, features, model_path, replace(STUMP, trees=2))
    training_job.fit_model(
        spark, features, model_path, replace(STUMP, min_leaf_users=1000)
    )
    assert FraudModel.load(spark, model_path).trees.getNumTrees == 1

    def get_action(user_id, *costs):
        return patrol_job.get_user_action(
            spark, features, model_path, user_id, Costs(*costs)
        )

    assert get_action(user_id) == "NONE"
    assert get_action(user_id, -20, -10) == "ALERT_AGENT"
    assert get_action("nobody") is None


def test_scoring_requires_matching_vocabulary(spark, table, empty_dir, tmp_path):
    model_path = str(tmp_path / "model")
    features_path = str(tmp_path / "features")
    FraudModel.fit(table, STUMP).save(spark, model_path)
    build_feature_store(spark, empty_dir, features_path, export_csv=False)
    with pytest.raises(ValueError, match="other categories"):
        patrol_job.patrol(spark, features_path, model_path)
    rebuilt = build_feature_store(
        spark, empty_dir, features_path, model_path, export_csv=False
    )
    assert rebuilt.vocabulary == table.vocabulary
