"""Predefined queries that run each operator over a full store table with production settings.

Each takes a Spark session and a directory containing ``documents.parquet``, ``labels.parquet`` or
``embeddings.parquet``. Large outputs such as token ids are reported as checksums, so that two runs
can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillwatch.llm.embedding_dedup import embedding_groups
from tillwatch.llm.language_id import LanguageModel
from tillwatch.llm.mixing import MixConfig, cyclic_weights
from tillwatch.llm.packing import tokenize_into_pieces, pack_pieces
from tillwatch.llm.pii import PiiModel
from tillwatch.llm.pii_kinds import BASE_KINDS
from tillwatch.llm.quality_classifier import QualityModel
from tillwatch.llm.quality_rules import COUNT_COLUMNS, evaluate_documents
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.simhash import simhash_groups
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.runtime.scratch import create_scratch_dir
from tillwatch.sources.store import Store

TRAINING_MIX = MixConfig(cyclic_weights([1, 2, 3]), budget=1.0, most_repeats=3)
SHINGLE_WORDS = 4
HAMMING_RADIUS = 4


def default_tokenizer_path() -> str:
    """Return the path of the production vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95, and keep one per group."""
    return embedding_groups(Store(spark, data_dir).read("embeddings"), cosine=0.95)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents, and predict on all of them."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold_id(4) == 2
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the training mix, including repeats."""
    plan = TRAINING_MIX.plan(_read_documents(spark, data_dir))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels, and pass documents scoring at least 0.3."""
    docs, labels = Store(spark, data_dir).read_all("documents", "labels")
    held_out = _fold_id(5) == 0
    scores = QualityModel.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    docs = _read_documents(spark, data_dir)

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span["is_base"])
    detections = PiiModel.fit(docs).find(docs)
    return detections.select(
        "doc_id",
        *[count_spans(kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS],
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read them back and checksum the token ids."""
    location = create_scratch_dir(spark, "token-output")
    write_token_files(
        _read_documents(spark, data_dir), location, default_tokenizer_path(), end_id=2
    )
    return _with_checksum(read_token_files(spark, location))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 16 shards of near-equal size in bytes."""
    return assign_shards(_read_documents(spark, data_dir), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "position",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, HAMMING_RADIUS
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality thresholds fitted per language and source."""
    evaluations = evaluate_documents(_read_documents(spark, data_dir))
    return evaluations.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, and return the position of each document piece."""
    return packing_report(_read_documents(spark, data_dir))


def packing_report(docs: DataFrame) -> DataFrame:
    """Run the ``packed_sequences`` query on any DataFrame of documents."""
    pieces = tokenize_into_pieces(
        docs, default_tokenizer_path(), capacity=2048, end_id=0
    )
    return pack_pieces(_with_checksum(pieces), capacity=2048).pieces


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read("documents")


def _fold_id(folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % folds


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", crc32("ids")).drop("ids")
