"""Command-line interface. Each command is a thin wrapper around one job; see ``--help``."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import (
    database_copy,
    end_to_end,
    exploration,
    features,
    history,
    loading,
    patrol,
    training,
    updates,
)
from tillwatch.ml.tuning import FULL_SEARCH, QUICK_SEARCH, Search
from tillwatch.operators.decisions import DEFAULT_COSTS, Costs
from tillwatch.runtime.session import build_session
from tillwatch.schema import (
    EXPORTED_TABLES,
    MODEL_SCORES,
    PAYMENT_FEED,
    PAYMENTS,
    TABLES,
    TableSpec,
)
from tillwatch.sources.database import Database
from tillwatch.sources.reports import Report
from tillwatch.sources.store import Store
from tillwatch.sources.table import StoredTable
from tillwatch.streaming import actions, ingest, payments
from tillwatch.streaming.runner import read_parquet_stream

# Argument definitions shared by the subcommands.
_ARGUMENTS = {
    "export": {"help": "folder of CSV files, or .parquet archive of their lines"},
    "store": {"help": "location of the stored tables"},
    "features": {"help": "location of the feature store"},
    "model": {"help": "location of the model"},
    "report": {"help": "location of the report"},
    "actions": {"help": "location of the table of recommended actions"},
    "output": {"help": "location below which everything is written"},
    "rate_pages": {"help": "Parquet data with the exchange-rate pages"},
    "feed": {"help": "Parquet data with payment messages"},
    "payments": {"help": "folder in which Parquet files of payments arrive"},
    "scores": {"help": "folder in which Parquet files of model scores arrive"},
    "history": {"help": "location of the table of monthly statistics"},
    "training_day": {
        "type": date.fromisoformat,
        "help": "learn from the time before this day",
    },
    "check_dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "days on which to decide",
    },
    "user_id": {"help": "id of the user"},
    "url": {"help": "JDBC address of the database"},
    "--properties": {
        "type": Path,
        "help": "JSON file with JDBC options, such as the password",
    },
    "--table": {
        "choices": [table.name for table in EXPORTED_TABLES if table.key],
        "default": PAYMENTS.name,
        "help": "table to add to (default: %(default)s)",
    },
    "--tables": {
        "nargs": "+",
        "metavar": "TABLE",
        "help": "only these tables; a load then fails if the export lacks one of them",
    },
    "--declarations": {
        "type": Path,
        "help": "JSON file that declares other tables to work with",
    },
    "--ignore-unmatched": {
        "action": "store_true",
        "help": "pass over files that name no table",
    },
    "--empty-missing": {
        "action": "store_true",
        "help": "empty the tables that the export lacks",
    },
    "--categories-of": {
        "metavar": "MODEL",
        "help": "keep the categories of this saved model",
    },
    "--no-csv": {"action": "store_true", "help": "skip the CSV export"},
    "--quick": {"action": "store_true", "help": "search among a few small models only"},
    "--candidates": {"type": int, "help": "number of settings to try"},
    "--tuning-users": {
        "type": int,
        "help": "compare settings on at most this many users",
    },
    "--cost-fp": {
        "type": float,
        "default": DEFAULT_COSTS.false_positive,
        "help": "utility of a false positive (default: %(default)s)",
    },
    "--cost-fn": {
        "type": float,
        "default": DEFAULT_COSTS.false_negative,
        "help": "utility of a false negative (default: %(default)s)",
    },
    "--interval": {
        "help": "keep running and look for data this often, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog this many files at a time",
    },
}
_FILE_OPTIONS = ("--tables", "--declarations", "--ignore-unmatched")
_TRIGGER_OPTIONS = ("--interval", "--files-per-batch")
_SEARCH_OPTIONS = ("--quick", "--candidates", "--tuning-users")
_COST_OPTIONS = ("--cost-fp", "--cost-fn")

# A command may return a short summary to print.
Command = Callable[[SparkSession, Namespace], DataFrame | None]

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    summary = args.command(build_session(), args)
    if summary is not None:
        summary.show(summary.cache().count(), truncate=False)
        summary.unpersist()


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _commands[name] = (command, arguments)
        return command

    return register


@_command("check", "export", *_FILE_OPTIONS)
def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a CSV export and report rule violations."""
    violations = loading.check_export(
        spark, args.export, _tables_from_args(args), args.ignore_unmatched
    )
    return violations.sort("table_name", "column_name", "rule_name")


@_command("load", "export", "store", *_FILE_OPTIONS, "--empty-missing")
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite tables with an export's valid records and quarantine the invalid ones."""
    tables = _tables_from_args(args)
    if_missing = "empty" if args.empty_missing else "fail" if args.tables else "keep"
    loading.load_tables(
        spark, args.export, args.store, tables, args.ignore_unmatched, if_missing
    )
    return loading.count_outcomes(Store(spark, args.store), tables).sort(
        "table_name", "outcome"
    )


@_command("reload", "export", "store", *_FILE_OPTIONS)
def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite only the tables whose exported records all pass validation."""
    tables = _tables_from_args(args)
    return loading.reload_tables(
        spark, args.export, args.store, tables, args.ignore_unmatched
    )


@_command("append", "export", "store", "--table", "--ignore-unmatched")
def _append(spark: SparkSession, args: Namespace) -> None:
    """Append an export's new records to a stored table."""
    loading.append_table(
        spark, args.export, args.store, TABLES[args.table], args.ignore_unmatched
    )


@_command("statistics", "store")
def _statistics(spark: SparkSession, args: Namespace) -> None:
    """Compute and store per-user payment statistics. Rerun after a load or an append."""
    updates.build_user_statistics(spark, args.store)


@_command("merge", "feed", "store")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new and corrected payments into the stored payments and statistics."""
    updates.apply_feed(
        spark, args.store, spark.read.schema(PAYMENT_FEED.schema).parquet(args.feed)
    )


@_command("explore", "store", "report")
def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the report that compares fraudsters with other users."""
    return exploration.write_report(spark, args.store, args.report).contents()


@_command("features", "store", "features", "--categories-of", "--no-csv")
def _features(spark: SparkSession, args: Namespace) -> None:
    """Build and store each user's features and label."""
    features.build_feature_store(
        spark, args.store, args.features, args.categories_of, export_csv=not args.no_csv
    )


@_command("train", "features", "model", *_SEARCH_OPTIONS)
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune boosted trees on the stored features and save the best model."""
    return training.train_model(
        spark, args.features, args.model, _search_from_args(args)
    ).to_frame(spark)


@_command("assess", "features", "report", *_SEARCH_OPTIONS)
def _assess(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate model performance on held-out users."""
    report = training.evaluate_training(
        spark, args.features, args.report, _search_from_args(args)
    )
    return report.read("summary")


@_command("patrol", "features", "model", "actions", *_COST_OPTIONS)
def _patrol(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a recommended action for every user."""
    actions_table = StoredTable(spark, args.actions)
    actions_table.replace(
        patrol.patrol(spark, args.features, args.model, _costs_from_args(args))
    )
    return actions_table.read().groupBy("action").count()


@_command("decide", "features", "model", "user_id", *_COST_OPTIONS)
def _decide(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the recommended action for one user."""
    return patrol.patrol(
        spark, args.features, args.model, _costs_from_args(args), args.user_id
    )


@_command("backfill", "store", "history")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill month-end snapshots of per-user payment statistics."""
    history.backfill_profiles(spark, args.store, args.history)


@_command("replay", "store", "report", "training_day", "check_dates", *_COST_OPTIONS)
def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a backtest and report when users created from the cutoff on would have been locked."""
    decisions = history.replay_patrol(
        spark, args.store, args.training_day, args.check_dates, _costs_from_args(args)
    )
    report_df = Report.write(spark, args.report, {"decisions": decisions}).read(
        "decisions"
    )
    return (
        report_df.filter("first_lock")
        .groupBy("label")
        .agg({"*": "count", "later_usd": "sum"})
    )


@_command("lock", "actions", "store")
def _lock(spark: SparkSession, args: Namespace) -> None:
    """Apply the recommended account locks to the stored users table."""
    patrol.lock_users(spark, args.store, StoredTable(spark, args.actions).read())


@_command("run", "export", "rate_pages", "output", *_SEARCH_OPTIONS, *_COST_OPTIONS)
def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline: load, build features, train and recommend actions."""
    decisions = end_to_end.run_pipeline(
        spark,
        args.export,
        args.rate_pages,
        args.output,
        _search_from_args(args),
        _costs_from_args(args),
    )
    return decisions.groupBy("action").count()


@_command("copy-tables", "store", "url", "--properties")
def _copy_tables(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the tables in a relational database with the stored tables."""
    database_copy.copy_tables(args.store, _database_from_args(spark, args))


@_command("load-database", "export", "url", "output", *_FILE_OPTIONS, "--properties")
def _load_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recreate relational database tables from an export and quarantine invalid records."""
    database = _database_from_args(spark, args)
    tables = _tables_from_args(args)
    database_copy.load_export(
        args.export, database, args.output, tables, args.ignore_unmatched
    )
    return database_copy.describe_tables(database, tables)


@_command("database-features", "url", "rate_pages", "--properties")
def _database_features(spark: SparkSession, args: Namespace) -> None:
    """Build features from a relational database and write them back to it."""
    database_copy.build_database_features(
        _database_from_args(spark, args), args.rate_pages
    )


@_command("copy-features", "features", "url", "--properties")
def _copy_features(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the feature and label tables in a relational database from the feature store."""
    database_copy.copy_features(args.features, _database_from_args(spark, args))


@_command("stream-ingest", "export", "output", *_FILE_OPTIONS, *_TRIGGER_OPTIONS)
def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid records from incoming CSV files and quarantine the invalid ones."""
    options = (
        _tables_from_args(args),
        args.files_per_batch,
        args.interval,
        args.ignore_unmatched,
    )
    ingest.ingest_files(spark, args.export, args.output, *options).awaitTermination()


@_command("stream-enrich", "feed", "store", "output", *_TRIGGER_OPTIONS)
def _stream_enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich incoming payment messages and convert their amounts to USD."""
    feed = read_parquet_stream(spark, args.feed, PAYMENT_FEED, args.files_per_batch)
    payments.enrich_messages(
        feed, args.store, args.output, args.interval
    ).awaitTermination()


@_command("stream-totals", "feed", "output", *_TRIGGER_OPTIONS)
def _stream_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain each user's running payment count, total and mean time between payments."""
    feed = read_parquet_stream(spark, args.feed, PAYMENT_FEED, args.files_per_batch)
    payments.track_user_totals(feed, args.output, args.interval).awaitTermination()


@_command("stream-volume", "payments", "store", "output", *_TRIGGER_OPTIONS)
def _stream_volume(spark: SparkSession, args: Namespace) -> None:
    """Maintain the daily payment volume by source and class."""
    stream = read_parquet_stream(spark, args.payments, PAYMENTS, args.files_per_batch)
    payments.track_daily_volume(
        stream, args.store, args.output, args.interval
    ).awaitTermination()


@_command("stream-actions", "scores", "output", *_COST_OPTIONS, *_TRIGGER_OPTIONS)
def _stream_actions(spark: SparkSession, args: Namespace) -> None:
    """Maintain each user's recommended action based on their latest score."""
    scores = read_parquet_stream(spark, args.scores, MODEL_SCORES, args.files_per_batch)
    query = actions.track_latest_actions(
        scores, args.output, _costs_from_args(args), args.interval
    )
    query.awaitTermination()


@_command(
    "stream-patrol",
    "feed",
    "store",
    "model",
    "output",
    *_COST_OPTIONS,
    *_TRIGGER_OPTIONS,
)
def _stream_patrol(spark: SparkSession, args: Namespace) -> None:
    """Rescore users as their payments arrive and update their recommended actions."""
    feed = read_parquet_stream(spark, args.feed, PAYMENT_FEED, args.files_per_batch)
    locations = (args.store, args.model, args.output)
    actions.patrol_feed(
        feed, *locations, _costs_from_args(args), args.interval
    ).awaitTermination()


def _search_from_args(args: Namespace) -> Search:
    search = QUICK_SEARCH if args.quick else FULL_SEARCH
    candidates = args.candidates or search.candidates
    return replace(search, candidates=candidates, most_users=args.tuning_users)


def _tables_from_args(args: Namespace) -> Sequence[TableSpec]:
    table_specs = {table.name: table for table in EXPORTED_TABLES}
    if args.declarations:
        entries = json.loads(args.declarations.read_text())
        table_specs = {entry["name"]: TableSpec.from_json(entry) for entry in entries}
    if unknown_tables := set(args.tables or ()) - table_specs.keys():
        raise SystemExit(f"No table is declared as {', '.join(sorted(unknown_tables))}")
    return [table_specs[name] for name in args.tables or table_specs]


def _costs_from_args(args: Namespace) -> Costs:
    return Costs(args.cost_fp, args.cost_fn)


def _database_from_args(spark: SparkSession, args: Namespace) -> Database:
    options = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, args.url, options)
