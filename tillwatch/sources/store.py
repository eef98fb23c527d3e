"""A directory-based catalog of named tables."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.runtime import files
from tillwatch.schema import TABLES, TableSpec
from tillwatch.sources.table import StoredTable


@dataclass(frozen=True)
class Store:
    """A catalog of the tables at one storage location.

    A table is either managed by this library, in the directory ``<name>``, or is an external
    Parquet file or directory named ``<name>.parquet``. The managed table takes precedence.
    """

    spark: SparkSession
    location: str

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, posixpath.join(self.location, name))

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for records that were not loaded into table ``name``."""
        return self.table(f"quarantine/{name}")

    def parquet_path(self, name: str) -> str:
        return posixpath.join(self.location, f"{name}.parquet")

    def has(self, name: str) -> bool:
        return self.table(name).exists() or files.exists(
            self.spark, self.parquet_path(name)
        )

    def read(self, name: str) -> DataFrame:
        table = self.table(name)
        if table.exists():
            return table.read()
        reader = (
            self.spark.read.schema(TABLES[name].schema)
            if name in TABLES
            else self.spark.read
        )
        return reader.parquet(self.parquet_path(name))

    def read_all(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def writable(self, spec: TableSpec) -> StoredTable:
        """Get or create a managed table. A new table is initialised from external data, if any."""
        table = self.table(spec.name)
        if not table.exists():
            table.create(
                spec.schema,
                self.parquet_path(spec.name) if self.has(spec.name) else None,
            )
        return table

    def branch(self, location: str, *specs: TableSpec) -> Store:
        """Clone the given tables into a new store. Writes to the clone do not affect this store."""
        target_store = Store(self.spark, location)
        for spec in specs:
            if self.table(spec.name).exists():
                target_store.table(spec.name).replace(self.read(spec.name))
            else:
                target_store.table(spec.name).create(
                    spec.schema, self.parquet_path(spec.name)
                )
        return target_store
