"""Streaming ingestion of CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.operators import validation
from tillwatch.operators.csv_lines import CsvLines
from tillwatch.runtime.threads import map_concurrently
from tillwatch.schema import EXPORTED_TABLES, QUARANTINE, TableSpec
from tillwatch.sources.csv_export import find_headers, scan_folder
from tillwatch.sources.store import Store
from tillwatch.streaming import runner

_SOURCE_POSITION_COLUMNS = ("file", "line_no")


class IngestTarget:
    """The landing (``valid``) and quarantine (``rejected``) tables for one source table."""

    def __init__(self, store: Store, table: TableSpec) -> None:
        self.table = table
        self.valid = store.table(f"landing/{table.name}")
        self.rejected = store.quarantine(f"landing/{table.name}")
        position_fields = [
            QUARANTINE.schema[column] for column in _SOURCE_POSITION_COLUMNS
        ]
        self.valid.create_if_missing(StructType([*position_fields, *table.schema]))
        self.rejected.create_if_missing(QUARANTINE.schema)

    def take(self, lines: CsvLines, batch_id: int) -> None:
        if not lines.delivers(self.table.name):
            return
        records = validation.check_records(lines, self.table)
        self.valid.append(
            validation.accepted(records, *_SOURCE_POSITION_COLUMNS), batch_id
        )
        self.rejected.append(validation.rejected(records), batch_id)


def ingest_files(
    spark: SparkSession,
    folder: str,
    store_location: str,
    tables: Sequence[TableSpec] = EXPORTED_TABLES,
    files_per_batch: int | None = None,
    interval: str | None = None,
    ignore_unmatched: bool = False,
) -> StreamingQuery:
    """Append valid, typed records from each new file to landing tables and quarantine the rest.

    A file must be complete when it appears in the folder. Keys are not checked at this stage, so
    duplicates are retained, each with its source ``file`` and ``line_no``. A file that matches
    no table fails the stream, unless ``ignore_unmatched`` is set.
    """
    targets = [IngestTarget(Store(spark, store_location), table) for table in tables]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines = find_headers(batch, ignore_unmatched)
        map_concurrently(spark, lambda target: target.take(lines, batch_id), targets)

    stream = scan_folder(
        spark, runner.create_file_stream_reader(spark, files_per_batch), folder, tables
    )
    return runner.start(stream, process_batch, store_location, "landing", interval)
