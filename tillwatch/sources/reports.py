"""Reports: sets of named result tables that are published atomically."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.runtime import files
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.threads import map_concurrently
from tillwatch.sources.commits import get_published_dir, publishing


class Report:
    """A report snapshot, pinned to the latest version at construction time.

    Raises:
        FileNotFoundError: no report has been written at the location.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = get_published_dir(spark, location)
        self._schemas = json.loads(
            files.read_text(spark, f"{self.folder}/sections.json")
        )

    @classmethod
    def write(
        cls, spark: SparkSession, location: str, sections: Mapping[str, DataFrame]
    ) -> Report:
        """Write one Parquet table per section, then atomically replace any previous report."""
        schemas = {name: df.schema.jsonValue() for name, df in sections.items()}
        with publishing(spark, location) as output_dir:
            files.create_text_file(
                spark, f"{output_dir}/sections.json", json.dumps(schemas)
            )
            map_concurrently(
                spark,
                lambda name: sections[name].write.parquet(f"{output_dir}/{name}"),
                sections,
            )
        return cls(spark, location)

    def read(self, section: str) -> DataFrame:
        schema = StructType.fromJson(self._schemas[section])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{section}")

    def contents(self) -> DataFrame:
        """Return the ``row_count`` and ``column_count`` of each stored ``section``."""

        def describe_section(section: str) -> tuple[str, int, int]:
            df = self.read(section)
            return section, df.count(), len(df.columns)

        section_stats = map_concurrently(self.spark, describe_section, self._schemas)
        schema = "section string, row_count bigint, column_count int"
        return create_local_dataframe(self.spark, section_stats, schema)
