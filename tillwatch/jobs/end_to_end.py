"""End-to-end pipeline from a CSV export to a recommended action for every user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.features import build_feature_store
from tillwatch.jobs.loading import load_tables
from tillwatch.jobs.patrol import patrol
from tillwatch.jobs.training import fit_model, train_model
from tillwatch.ml.tuning import Search
from tillwatch.operators.decisions import DEFAULT_COSTS, Costs
from tillwatch.schema import RATE_PAGES
from tillwatch.sources.store import Store
from tillwatch.sources.table import StoredTable


def run_pipeline(
    spark: SparkSession,
    export: str,
    rate_pages_path: str,
    output_location: str,
    search: Search | None = None,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Run the load, feature, training and scoring stages, and return the stored actions.

    The stages write ``tables``, ``features``, ``model`` and ``actions`` under ``output_location``.
    Each overwrites its output atomically and reads only what upstream stages persisted. After a
    failure, either rerun the pipeline or resume from the failed stage's job.

    Args:
        search: hyperparameter search settings. If None, one model is fitted with the defaults.
    """
    tables_path, features_path, model_path, actions_path = (
        f"{output_location}/{name}"
        for name in ("tables", "features", "model", "actions")
    )
    load_tables(spark, export, tables_path)
    Store(spark, tables_path).table(RATE_PAGES.name).create(
        RATE_PAGES.schema, rate_pages_path
    )
    build_feature_store(spark, tables_path, features_path, export_csv=False)
    if search is None:
        fit_model(spark, features_path, model_path)
    else:
        train_model(spark, features_path, model_path, search)
    actions_table = StoredTable(spark, actions_path)
    actions_table.replace(patrol(spark, features_path, model_path, costs))
    return actions_table.read()
