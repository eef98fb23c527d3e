"""A Parquet table with atomic overwrite, append and upsert operations."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwatch.operators.joins import (
    get_broadcast_threshold,
    group_semi_join,
    split_by_bloom_filter,
    bloom_filtered_join,
)
from tillwatch.runtime import files
from tillwatch.runtime.frames import estimate_size_bytes
from tillwatch.sources.buckets import BucketLayout, scan
from tillwatch.sources.commits import CommitLog

_VERSION_COLUMN = "_version"
_DELETED_COLUMN = "_deleted"

# Compact the table once its updates exceed this fraction of the base data size.
_MAX_UPDATE_SHARE = 0.2
# Merge base folders or update folders when their respective count exceeds this limit.
_MAX_FOLDERS = 24


@dataclass(frozen=True)
class _TableState:
    """Table metadata recorded in a commit."""

    version: int = 0
    schema: dict[str, Any] | None = None
    base: Sequence[str] = ()
    updates: Sequence[str] = ()
    key: Sequence[str] = ()
    last_batch: int = -1
    buckets: Sequence[str | int] = ()
    sizes: dict[str, int] = dataclasses.field(default_factory=dict)

    def has_batch(self, batch_id: int | None) -> bool:
        """Check for a replayed batch. Spark replays only the last one, so earlier IDs raise."""
        if batch_id is not None and batch_id < self.last_batch:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {self.last_batch}. "
                "The stream's progress was lost, or the table belongs to another stream."
            )
        return batch_id == self.last_batch


class StoredTable:
    """A table in a dedicated location. Commits are atomic, so partial writes are never visible.

    An upsert writes only the changed rows, so its cost does not grow with the table. They
    supersede older rows with the same key at read time (merge-on-read). After ``partition_by``,
    lookups on that column use bucket pruning.

    The ``batch_id`` of a streaming micro-batch can be committed together with its rows. This
    makes the write idempotent: a batch that Spark replays after a restart is skipped.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._log = CommitLog(spark, location)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state().version

    @property
    def last_batch(self) -> int:
        return self._state().last_batch

    @property
    def column_names(self) -> list[str]:
        schema = self._state().schema
        return StructType.fromJson(schema).names if schema else []

    def exists(self) -> bool:
        return self.version > 0

    def is_new(self) -> bool:
        """Return whether the table has no base or update folders yet."""
        state = self._state()
        return not state.base and not state.updates

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        Raises:
            FileNotFoundError: the table has not been created.
        """
        return self._read(lambda rows: rows)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching the given distinct keys."""
        return self._read(
            lambda rows: bloom_filtered_join(rows, keys, keys.columns, "left_semi"),
            keys,
        )

    def read_groups(self, groups: DataFrame) -> DataFrame:
        """Return the rows matching the given distinct values of the grouping columns."""
        return self._read(
            partial(group_semi_join, wanted=groups, on=groups.columns), groups
        )

    def create(self, schema: StructType, from_parquet: str | None = None) -> None:
        """Create or reset the table, either empty or backed by existing Parquet data.

        That data is referenced in place and never modified. Missing columns are read as null.
        """
        base = [files.qualify_path(self.spark, from_parquet)] if from_parquet else []
        self._commit(
            self._state(), schema=schema.jsonValue(), base=base, updates=[], buckets=()
        )

    def create_if_missing(self, schema: StructType | str) -> None:
        if not self.exists():
            self.create(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )

    def replace(
        self,
        rows: DataFrame,
        buckets: BucketLayout = BucketLayout(),
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the table with ``rows``."""
        state = dataclasses.replace(self._state(), buckets=tuple(buckets), updates=[])
        base = [self._write(rows, state)]
        self._commit(state, batch_id, schema=rows.schema.jsonValue(), base=base)

    def partition_by(self, column: str, lookup_count: int = 1) -> BucketLayout:
        """Bucket the table by ``column``, unless the current bucket count is close enough.

        Later upserts must include ``column`` in their key, so that a row stays in its bucket.

        Args:
            lookup_count: number of values in the upcoming lookup. If it exceeds the target bucket
                count, most of the table is scanned anyway, so the rewrite is deferred.
        """
        state = self._state()
        current_layout = (
            BucketLayout(*state.buckets)
            if column in state.buckets
            else BucketLayout(column)
        )
        target_layout = BucketLayout.for_size(
            self.spark, column, self._bytes(state, state.base)
        )
        if (
            target_layout.count <= 2 * current_layout.count
            or lookup_count > target_layout.count
        ):
            return current_layout
        self.replace(self.read(), target_layout)
        return target_layout

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, creating the table if needed. The caller must ensure that keys are new."""
        state = self._state()
        if state.has_batch(batch_id):
            return
        if state.updates:
            self.upsert(rows, state.key, batch_id=batch_id)
            return
        schema = _merge_schema(state, rows.schema)
        self._commit(
            state, batch_id, schema=schema, base=[*state.base, self._write(rows, state)]
        )
        self._tidy_appends()

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        delete: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert rows, which must be unique by ``key``, creating the table if needed.

        Args:
            delete: distinct keys to delete from the table, unless they also appear in ``rows``.
        """
        state = self._state()
        if state.has_batch(batch_id):
            return
        if self.is_new():
            self.append(rows, batch_id)
            return
        if state.updates and list(key) != list(state.key):
            raise ValueError(
                f"The table at {self.location} is keyed by {state.key}, not {key}"
            )
        schema = _merge_schema(state, rows.schema)
        changes = rows.withColumn(_DELETED_COLUMN, lit(False))
        if delete is not None:
            changes = changes.join(delete.select(*key), list(key), "full").fillna(
                {_DELETED_COLUMN: True}
            )
        folder = self._write(
            changes.withColumn(_VERSION_COLUMN, lit(state.version + 1)), state
        )
        self._commit(
            state, batch_id, schema=schema, updates=[*state.updates, folder], key=key
        )
        self._tidy_updates()

    def compact(self) -> None:
        """Rewrite the table into one folder, with all updates applied."""
        self.replace(self.read(), BucketLayout(*self._state().buckets))

    def folders(self) -> list[str]:
        """List the folders referenced by the current version. Older ones may be vacuumed."""
        state = self._state()
        return [self._log.path_of(folder) for folder in (*state.base, *state.updates)]

    def _read(
        self,
        filter_rows: Callable[[DataFrame], DataFrame],
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table, filtering at the scan so only matching rows are merged with updates."""
        state = self._state()
        if state.schema is None:
            raise FileNotFoundError(f"There is no table at {self.location}")
        schema = StructType.fromJson(state.schema)
        bucket_ids = (
            None if wanted is None else BucketLayout(*state.buckets).holding(wanted)
        )
        base = self._scan(state, state.base, schema, bucket_ids)
        if not state.updates:
            return filter_rows(base).select(*schema.names)
        base = base.withColumns({_VERSION_COLUMN: lit(0), _DELETED_COLUMN: lit(False)})
        updates = self._scan(
            state, state.updates, _build_update_schema(state), bucket_ids
        )
        latest_rows = _drop_superseded_rows(
            filter_rows(base.unionByName(updates)), updates, state.key
        )
        return latest_rows.filter(~col(_DELETED_COLUMN)).select(*schema.names)

    def _tidy_appends(self) -> None:
        state = self._state()
        if len(state.base) > _MAX_FOLDERS:
            schema = StructType.fromJson(state.schema)
            self._commit(state, base=self._join_recent(state, state.base, schema))

    def _tidy_updates(self) -> None:
        """Compact update folders when they grow too large or numerous, to keep reads cheap."""
        state = self._state()
        if self._bytes(state, state.updates) > _MAX_UPDATE_SHARE * self._bytes(
            state, state.base
        ):
            self.compact()
        elif len(state.updates) > _MAX_FOLDERS:
            compacted_folders = self._join_recent(
                state, state.updates, _build_update_schema(state)
            )
            self._commit(state, updates=compacted_folders)

    def _join_recent(
        self, state: _TableState, folders: Sequence[str], schema: StructType
    ) -> list[str]:
        """Compact recent folders. An older one is only rewritten when it would double in size."""
        sizes = [self._bytes(state, [folder]) for folder in folders]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = min(next(candidate_indices, len(sizes)), len(sizes) - 2)
        return [
            *folders[:start],
            self._write(self._scan(state, folders[start:], schema), state),
        ]

    def _scan(
        self,
        state: _TableState,
        folders: Sequence[str],
        schema: StructType,
        bucket_ids: Collection[int] | None = None,
    ) -> DataFrame:
        paths = [self._log.path_of(folder) for folder in folders]
        if paths and BucketLayout(*state.buckets).count == 1:
            # External data may have its own partition columns, which need partition discovery.
            return self.spark.read.schema(schema).parquet(*paths)
        return scan(self.spark, paths, schema, bucket_ids)

    def _bytes(self, state: _TableState, folders: Sequence[str]) -> int:
        """Sum the folder sizes in bytes, using sizes cached in the commit to avoid file listing."""
        return sum(
            state.sizes.get(folder)
            or files.get_total_bytes(self.spark, self._log.path_of(folder))
            for folder in folders
        )

    def _write(self, rows: DataFrame, state: _TableState) -> str:
        folder = self._log.new_folder()
        BucketLayout(*state.buckets).write(rows, self._log.path_of(folder))
        return folder

    def _state(self) -> _TableState:
        return _TableState(**(self._log.latest() or {}))

    def _commit(
        self, state: _TableState, batch_id: int | None = None, **changes: Any
    ) -> None:
        if batch_id is not None:
            changes["last_batch"] = batch_id
        next_state = dataclasses.replace(state, version=state.version + 1, **changes)
        folders = (*next_state.base, *next_state.updates)
        managed_folders = [
            folder for folder in folders if self._log.path_of(folder) != folder
        ]
        sizes = {folder: self._bytes(state, [folder]) for folder in managed_folders}
        self._log.commit(dataclasses.asdict(next_state) | {"sizes": sizes})


def _build_update_schema(state: _TableState) -> StructType:
    return (
        StructType.fromJson(state.schema)
        .add(_VERSION_COLUMN, "integer")
        .add(_DELETED_COLUMN, "boolean")
    )


def _drop_superseded_rows(
    rows: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    aliases = {column: f"_update_{column}" for column in (*key, _VERSION_COLUMN)}
    key_conditions = [col(column) == col(aliases[column]) for column in key]
    is_newer = col(aliases[_VERSION_COLUMN]) > col(_VERSION_COLUMN)
    versions = updates.select(*aliases).withColumnsRenamed(aliases)
    if estimate_size_bytes(versions) <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(versions, [*key_conditions, is_newer], "left_anti")
    candidate_rows, unmatched_rows = split_by_bloom_filter(rows, updates, key)
    return candidate_rows.join(
        versions, [*key_conditions, is_newer], "left_anti"
    ).unionByName(unmatched_rows)


def _merge_schema(state: _TableState, incoming_schema: StructType) -> dict[str, Any]:
    """Return the table's schema with any new columns added. Raise TypeError on a type change."""
    schema = StructType.fromJson(state.schema) if state.schema else StructType()
    for field in incoming_schema:
        if field.name not in schema.names:
            schema.add(field)
        elif schema[field.name].dataType != field.dataType:
            raise TypeError(
                f"Column {field.name} holds {schema[field.name].dataType.simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    return schema.jsonValue()
