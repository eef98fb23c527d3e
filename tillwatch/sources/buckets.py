"""Parquet data hash-partitioned on a string column, so lookups can prune buckets."""

from __future__ import annotations

import math
import zlib
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, lit
from pyspark.sql.types import StructType

from tillwatch.runtime import files
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.settings import BUCKET_BYTES

_BUCKET_COLUMN = "bucket_no"
_MAX_BUCKETS = 65_536
# The data is mostly hexadecimal ids, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"


class BucketLayout(NamedTuple):
    """Bucketing column and count. A single bucket is written unpartitioned, without a shuffle."""

    column: str = ""
    count: int = 1

    @classmethod
    def for_size(
        cls, spark: SparkSession, column: str, size_bytes: int
    ) -> BucketLayout:
        num_buckets = math.ceil(size_bytes / BUCKET_BYTES.value(spark))
        return cls(column, min(max(num_buckets, 1), _MAX_BUCKETS))

    def write(self, rows: DataFrame, path: str) -> None:
        """Write ``rows`` to a new directory. Spark splits skewed buckets across tasks."""
        if self.count == 1:
            rows.write.parquet(path, compression=COMPRESSION)
            return
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, self._number()).hint(
            "rebalance", _BUCKET_COLUMN
        )
        sorted_df = bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, self.column)
        sorted_df.write.partitionBy(_BUCKET_COLUMN).parquet(
            path, compression=COMPRESSION
        )

    def holding(self, keys: DataFrame | Iterable[str]) -> Collection[int] | None:
        """Return the bucket ids for ``keys``, or None if most buckets must be scanned anyway."""
        if (
            self.count == 1
            or isinstance(keys, DataFrame)
            and self.column not in keys.columns
        ):
            return None
        if isinstance(keys, DataFrame):
            bucket_ids = {
                row[0] for row in keys.select(self._number()).distinct().collect()
            }
        else:
            bucket_ids = {zlib.crc32(key.encode()) % self.count for key in keys}
        return bucket_ids if len(bucket_ids) <= self.count / 2 else None

    def _number(self) -> Column:
        return crc32(coalesce(self.column, lit("")).cast("binary")) % self.count


def scan(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    buckets: Collection[int] | None = None,
) -> DataFrame:
    """Read directories written by ``BucketLayout.write``, optionally pruned to ``buckets``."""
    if buckets is not None:
        patterns = [
            f"{path}/{_BUCKET_COLUMN}={{{','.join(map(str, buckets))}}}"
            for path in paths
        ]
        paths = [
            pattern
            for pattern in patterns
            if buckets and files.find_last_glob_match(spark, pattern)
        ]
    if not paths:
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
