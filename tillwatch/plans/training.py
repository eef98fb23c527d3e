"""Queries that train and evaluate the fraud model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.jobs import training
from tillwatch.jobs.features import build_feature_store, compute_features
from tillwatch.jobs.patrol import patrol
from tillwatch.ml import assessment, classifiers
from tillwatch.ml.model import BALANCED, FraudModel, TreeSettings
from tillwatch.ml.sampling import hold_out
from tillwatch.ml.tuning import Search
from tillwatch.operators import splits
from tillwatch.operators.decisions import (
    DEFAULT_COSTS,
    Costs,
    count_action_outcomes,
    with_action,
)
from tillwatch.operators.enrichment import labelled_users
from tillwatch.operators.features import PAYMENT_INPUT_COLUMNS, FeatureTable
from tillwatch.operators.joins import check_broadcast_size
from tillwatch.operators.metrics import CONFUSION_CELLS, METRICS
from tillwatch.operators.versions import newest_payments, upsert_rows
from tillwatch.runtime.scratch import materialise, create_scratch_dir
from tillwatch.sources.reports import Report
from tillwatch.sources.store import Store

# Default hyperparameter search: samples a few candidates from the full grid (``FULL_SEARCH``: 80).
SHORT_SEARCH = Search(candidates=2)

LOSS_CURVE_SETTINGS = TreeSettings(
    max_depth=6,
    learning_rate=0.1,
    trees=70,
    positive_weight=1,
    min_leaf_users=20,
    min_gain=0.005,
)


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = splits.DEFAULT_SEED
) -> DataFrame:
    """Split the labelled users 75/25 into train and test sets, stratified by label."""
    labels_df = labelled_users(*Store(spark, data_dir).read_all("users", "countries"))
    return splits.with_subset(labels_df, seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = splits.NUM_FOLDS
) -> DataFrame:
    """Assign the labelled users to cross-validation folds, stratified by label."""
    labels_df = labelled_users(*Store(spark, data_dir).read_all("users", "countries"))
    return splits.with_fold(labels_df, folds)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced boosted trees on the 75% training split and score all labelled users."""
    split = hold_out(_compute_labelled_features(spark, data_dir))
    model = FraudModel.fit(split.train, TreeSettings(positive_weight=BALANCED))
    scored_df = model.score(split.everyone)
    return scored_df.select("user_id", "label", "subset", "probability", "prediction")


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold fraud probability for each labelled user."""
    return assessment.out_of_fold_scores(_compute_labelled_features(spark, data_dir))


def train_fraud_model(
    spark: SparkSession, data_dir: str, search: Search = SHORT_SEARCH
) -> DataFrame:
    """Run the training job and return the candidates with their cross-validated F1 scores."""
    features_dir = _build_feature_store(spark, data_dir)
    model_dir = create_scratch_dir(spark, "model")
    candidates_df = training.train_model(
        spark, features_dir, model_dir, search
    ).to_frame(spark)
    return candidates_df.withColumnRenamed("mean_score", "mean_f1")


def repeated_holdout(
    spark: SparkSession, data_dir: str, search: Search = SHORT_SEARCH
) -> DataFrame:
    """Split, tune and evaluate three times to estimate performance on unseen users."""
    runs_df = _build_holdout_report(spark, data_dir, search).read("runs")
    return runs_df.select(
        "seed", "test_users", "test_fraudsters", *CONFUSION_CELLS, *METRICS
    )


def holdout_score_summary(
    spark: SparkSession, data_dir: str, search: Search = SHORT_SEARCH
) -> DataFrame:
    """Return each metric's mean and standard deviation across the ``repeated_holdout`` runs."""
    return _build_holdout_report(spark, data_dir, search).read("summary")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four classifier types on one split and evaluate each on the same five metrics."""
    split = hold_out(_compute_labelled_features(spark, data_dir))
    return classifiers.compare_classifiers(
        split, classifiers.standard_classifiers()
    ).select(
        "classifier",
        col("total").alias("test_users"),
        (col("tp") + col("fn")).alias("test_fraudsters"),
        *CONFUSION_CELLS,
        *METRICS,
    )


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored payments, then score all users with the payment feed upserted."""
    store = Store(spark, data_dir)
    model_dir = create_scratch_dir(spark, "model")
    FraudModel.fit(_compute_labelled_features(spark, data_dir)).save(spark, model_dir)
    model = FraudModel.load(spark, model_dir)
    latest_df = materialise(
        newest_payments(store.read("payment_feed"), PAYMENT_INPUT_COLUMNS), "feed"
    )
    merged_df = upsert_rows(store.read("payments"), latest_df, "id").select(
        *PAYMENT_INPUT_COLUMNS
    )
    _, can_broadcast_feed = check_broadcast_size(latest_df.select("id"))
    # If the feed is too large to broadcast, every scan of the upsert would shuffle all payments.
    payments_df = (
        merged_df if can_broadcast_feed else materialise(merged_df, "payments")
    )
    feature_table = compute_features(store, model.vocabulary, payments_df)
    scored_df = model.score(feature_table)
    return scored_df.select(
        "user_id", "label", "transaction_count", "probability", "prediction"
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user before and after a model save/load round trip."""
    feature_table = compute_features(Store(spark, data_dir))
    model_dir = create_scratch_dir(spark, "model")
    model = FraudModel.fit(feature_table)
    model.save(spark, model_dir)
    before_df = model.score(feature_table).withColumnRenamed(
        "probability", "probability_before"
    )
    after_df = FraudModel.load(spark, model_dir).score(
        feature_table.with_rows(before_df.drop("prediction"))
    )
    return after_df.select(
        "user_id",
        "label",
        "probability_before",
        col("probability").alias("probability_after"),
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout loss per boosting iteration, to help choose the tree count."""
    return assessment.loss_curve(
        hold_out(_compute_labelled_features(spark, data_dir)), LOSS_CURVE_SETTINGS
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and rank its features by importance."""
    return assessment.rank_feature_importances(
        spark, FraudModel.fit(_compute_labelled_features(spark, data_dir))
    )


def leaky_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show target leakage by comparing models trained with and without the account state."""
    split = hold_out(_compute_labelled_features(spark, data_dir))
    users_df = Store(spark, data_dir).read("users")
    error_count = col("fp") + col("fn")
    return assessment.compare_with_user_column(split, users_df, "state").select(
        "variant",
        "test_users",
        "test_fraudsters",
        error_count.alias("mistakes"),
        (1 - error_count / col("test_users")).alias("accuracy"),
        "roc_auc",
    )


def holdout_action_outcomes(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Apply the decision rule to the holdout set and count the outcomes of each action."""
    split = hold_out(_compute_labelled_features(spark, data_dir))
    scored_df = FraudModel.fit(split.train).score(split.test)
    return count_action_outcomes(with_action(scored_df, "probability", costs))


def patrol_users(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Build a feature store, fit and save a model, then run the decision job on them."""
    features_dir = _build_feature_store(spark, data_dir)
    model_dir = create_scratch_dir(spark, "model")
    training.fit_model(spark, features_dir, model_dir)
    return patrol(spark, features_dir, model_dir, costs).drop("transaction_count")


def _compute_labelled_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    return compute_features(Store(spark, data_dir)).labelled()


def _build_feature_store(spark: SparkSession, data_dir: str) -> str:
    features_dir = create_scratch_dir(spark, "feature-store")
    build_feature_store(spark, data_dir, features_dir, export_csv=False)
    return features_dir


def _build_holdout_report(spark: SparkSession, data_dir: str, search: Search) -> Report:
    features_dir = _build_feature_store(spark, data_dir)
    report_dir = create_scratch_dir(spark, "report")
    return training.evaluate_training(spark, features_dir, report_dir, search)
