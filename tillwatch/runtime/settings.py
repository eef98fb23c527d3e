"""Library-specific Spark settings. They affect partitioning and parallelism, never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
SLICE_ROWS = Setting("spark.tillwatch.sliceRows", 25_000)

# Target bucket size for tables that are partitioned for key lookups.
BUCKET_BYTES = Setting("spark.tillwatch.bucketBytes", 32 << 20)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
