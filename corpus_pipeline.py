"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the input table directory. All
but the last preserve the input columns. Empty input produces empty output at every stage. See each
operator's docstring for how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tillwatch.llm.language_id import LanguageModel
from tillwatch.llm.pii import PiiModel
from tillwatch.llm.queries import (
    HAMMING_RADIUS,
    SHINGLE_WORDS,
    TRAINING_MIX,
    packing_report,
)
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.runtime.scratch import create_scratch_dir, scratch_scope
from tillwatch.sources.store import Store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no language learned from the ``lang`` labels."""
    return LanguageModel.fit(docs).keep_accepted(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, HAMMING_RADIUS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted = PiiModel.fit(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights. Copies keep their ``doc_id``."""
    return TRAINING_MIX.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece of each document copy to a position in a training sequence."""
    return packing_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet output that the next one reads.

    Args:
        output_dir: a new directory that stores each stage's output under the stage name. Defaults
            to a scratch directory that exists for the lifetime of the application.
    """
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = Store(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
