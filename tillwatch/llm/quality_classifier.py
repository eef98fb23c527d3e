"""Score document quality with a small calibrated neural network over pooled word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

from tillwatch.llm.batches import to_binary_array, get_binary_buffers
from tillwatch.llm.expressions import hash_fraction
from tillwatch.llm.network import Network
from tillwatch.llm.word_vectors import POOLED_PART_SIZES, WordVectors
from tillwatch.llm.workers import Batches, map_batches

_FEATURE_DIMENSIONS = sum(POOLED_PART_SIZES)


@dataclass(frozen=True)
class QualityModel:
    """A fitted, fixed-size quality classifier."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
    ) -> QualityModel:
        """Fit word vectors on all texts and train the network on the labelled ones.

        Labels other than 0 and 1, and labels with no matching document, are ignored. If a document
        has several labels, the minimum is used. Duplicate documents count once.

        Args:
            labels: a DataFrame with ``doc_id`` and ``quality`` columns.
            sample_rows: the maximum number of labelled documents used to train the network.
        """
        vectors = WordVectors.fit(docs)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

        def extract_features(batches: Batches) -> Batches:
            for batch in batches:
                embeddings = broadcast_vectors.value.pool(batch["text"])
                packed = to_binary_array(
                    embeddings.ravel(),
                    _FEATURE_DIMENSIONS * np.arange(len(embeddings) + 1),
                )
                yield batch.drop_columns("text").append_column("features", packed)

        labelled_docs = docs.select("doc_id", "text").join(
            _sample_labels(labels, sample_rows), "doc_id"
        )
        texts = labelled_docs.select(
            xxhash64(lit(1), "doc_id").alias("turn"), "label", "text"
        )
        examples = map_batches(
            texts, extract_features, "turn long, label int, features binary"
        ).distinct()
        table = examples.orderBy("turn", "features").limit(sample_rows).toArrow()
        features = get_binary_buffers(table["features"].combine_chunks())[0].view(
            np.float32
        )
        network = Network.fit(
            features.reshape(-1, _FEATURE_DIMENSIONS),
            table["label"].to_numpy(),
            POOLED_PART_SIZES,
        )
        return cls(vectors, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of quality 1 given the full text.

        Null and blank texts are scored as the zero vector. Duplicate rows and null ids are
        preserved, empty input produces no rows, and other columns are ignored.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(batches: Batches) -> Batches:
            model = broadcast_model.value
            for batch in batches:
                scores = model.network.probabilities(model.vectors.pool(batch["text"]))
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        texts = docs.select(col("doc_id").cast("long"), "text")
        return map_batches(texts, score_batches, "doc_id long, score double")


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` labels, so that the result is small enough to broadcast."""
    valid_labels = labels.filter(col("quality").isin(0, 1) & isnotnull("doc_id"))
    sample_key = hash_fraction("doc_id")
    sampled = valid_labels.filter(sample_key * valid_labels.count() < 2 * limit)
    deduplicated = sampled.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    return broadcast(deduplicated.orderBy(sample_key).limit(limit))
