"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Every word has a fixed, sparse random *index vector*. Its context vector is the sum of its
neighbours' index vectors over the corpus, so words in similar contexts get similar embeddings.
Words are hashed into a fixed-size table. Hash collisions make rare words unreliable, so each word's
*shape* (its case, digits and symbols) is embedded in the same way.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.batches import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    ranges,
    segment_sums,
    split_words,
    text_slices,
)
from tillwatch.llm.workers import Batches, map_batches
from tillwatch.runtime.settings import get_shuffle_partitions

DIMENSIONS = 48
# Pooled vector layout: the log word count, then three pooled statistics each for words and shapes.
POOLED_PART_SIZES = (1, *(DIMENSIONS, 1, 1) * 2)

_WORD_BITS = 14
_SHAPE_BITS = 12
_NUM_ROWS = (1 << _WORD_BITS) + (1 << _SHAPE_BITS)
_NUM_NONZEROS = 4
_NUM_BLOCKS = 256
# Roughly the norm of a context vector summed over a few hundred unrelated neighbours.
_HALF_WEIGHT_LENGTH = 40
_TEXT_BATCH_BYTES = 512 << 10
_WORDS_AT_ONCE = 1 << 15

# Byte classes 1 to 5. Class 0 covers the remaining ASCII bytes: symbols and control characters.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:?'\"()-",
    bytes(range(128, 256)),
)
_BYTE_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CHAR_CLASSES, start=1):
    _BYTE_CLASS[list(_members)] = _number

_rng = np.random.default_rng(42)
_BYTE_HASHES = _rng.integers(1 << 32, size=16 * 256, dtype=np.uint32)
# An index vector has a single +1 or -1 in each of its equal-sized sections.
_SECTION_SIZE = DIMENSIONS // _NUM_NONZEROS
_INDEX_POSITIONS = _rng.integers(_SECTION_SIZE, size=(_NUM_NONZEROS, _NUM_ROWS))
_INDEX_POSITIONS += _SECTION_SIZE * np.arange(_NUM_NONZEROS)[:, None]
_INDEX_SIGNS = _rng.choice([-1, 1], size=(_NUM_NONZEROS, _NUM_ROWS))


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with a unit vector per word bucket and shape (4 MB for any corpus size)."""

    table: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> WordVectors:
        """Fit embeddings by aggregating context vectors. Integer sums keep this deterministic."""
        spark = docs.sparkSession
        # Each task emits a full table, so scale the task count with the cluster, not the corpus.
        num_partitions = max(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        schema = "block long, sums binary"
        partial_df = map_batches(
            docs.select("text").coalesce(num_partitions),
            _accumulate_context_vectors,
            schema,
        )
        contexts = np.zeros((_NUM_BLOCKS, _NUM_ROWS * DIMENSIONS // _NUM_BLOCKS))
        for block, sums in map_batches(
            partial_df.repartition("block"), _sum_blocks, schema
        ).collect():
            contexts[block] = np.frombuffer(sums, np.int64)
        return cls.from_contexts(contexts.reshape(_NUM_ROWS, DIMENSIONS))

    @classmethod
    def from_contexts(cls, contexts: np.ndarray) -> WordVectors:
        """Build embeddings from context vectors, adding index vectors to keep words distinct."""
        # Project out the common component: frequent words co-occur with everything, adding no signal.
        common = _normalise_rows(contexts.sum(axis=0, keepdims=True))
        contexts = contexts - contexts @ common.T * common
        index_vectors = np.zeros_like(contexts)
        index_vectors[np.arange(_NUM_ROWS), _INDEX_POSITIONS] = _INDEX_SIGNS
        # Down-weight the context vectors of rare words, which reflect only a few documents.
        contexts /= (
            np.linalg.norm(contexts, axis=1, keepdims=True) + _HALF_WEIGHT_LENGTH
        )
        return cls(
            _normalise_rows(contexts + _normalise_rows(index_vectors)).astype(
                np.float32
            )
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return a vector per text, laid out as ``POOLED_PART_SIZES``; zeros if it has no words."""
        pooled = [np.zeros((0, sum(POOLED_PART_SIZES)), np.float32)]
        for word_ids, shape_ids, counts in _iter_embedding_indices(texts):
            rows = np.zeros((len(counts), sum(POOLED_PART_SIZES)), np.float32)
            rows[:, 0] = np.log1p(counts)
            for row, (start, stop) in zip(
                rows, pairwise(lengths_to_offsets(counts).tolist())
            ):
                if stop > start:
                    row[1:] = np.concatenate(
                        [self._pool(x[start:stop]) for x in (word_ids, shape_ids)]
                    )
            pooled.append(rows)
        return np.concatenate(pooled)

    def _pool(self, rows: np.ndarray) -> np.ndarray:
        """Return the mean vector, its norm, and the mean cosine similarity of adjacent vectors."""
        vector_sum, similarity_sum = 0.0, 0.0
        for start in range(0, len(rows), _WORDS_AT_ONCE):
            vectors = self.table.take(rows[start : start + _WORDS_AT_ONCE + 1], axis=0)
            vector_sum += np.einsum("ij->j", vectors[:_WORDS_AT_ONCE])
            similarity_sum += np.vdot(vectors[1:], vectors[:-1])
        mean = vector_sum / len(rows)
        return np.append(
            mean, [np.sqrt(mean @ mean), similarity_sum / max(len(rows) - 1, 1)]
        )


def _iter_embedding_indices(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, shape indices and per-text word counts for each batch of texts."""
    for batch_slice in text_slices(texts, _TEXT_BATCH_BYTES):
        words, counts = split_words(texts[batch_slice])
        encoded = words.dictionary_encode()
        data, offsets = get_binary_buffers(encoded.dictionary)
        starts, lengths = offsets[:-1], np.diff(offsets)
        positions = ranges(np.zeros_like(lengths), lengths) % 16
        buckets = (
            segment_sums(_BYTE_HASHES[positions << 8 | data], lengths)
            >> 32 - _WORD_BITS
        )
        classes = _BYTE_CLASS[data].astype(np.int64)
        class_masks = np.bitwise_or.reduceat(1 << classes, starts)
        shapes = class_masks << 6 | classes[starts] << 3 | classes[offsets[1:] - 1]
        indices = encoded.indices.to_numpy()
        yield buckets.astype(np.int64)[indices], (shapes + (1 << _WORD_BITS))[
            indices
        ], counts


def _accumulate_context_vectors(batches: Batches) -> Batches:
    sums = np.zeros(_NUM_ROWS * DIMENSIONS, np.int64)
    for batch in batches:
        for word_ids, shape_ids, counts in _iter_embedding_indices(batch["text"]):
            bigram_starts = ranges(
                lengths_to_offsets(counts)[:-1], np.maximum(counts - 1, 0)
            )
            for rows in (word_ids, shape_ids):
                left = rows[bigram_starts]
                right = rows[bigram_starts + 1]
                for offsets, neighbours in (
                    (left * DIMENSIONS, right),
                    (right * DIMENSIONS, left),
                ):
                    for positions, signs in zip(_INDEX_POSITIONS, _INDEX_SIGNS):
                        np.add.at(
                            sums, offsets + positions[neighbours], signs[neighbours]
                        )
    if sums.any():
        blocks = to_binary_array(
            sums, np.arange(_NUM_BLOCKS + 1) * (len(sums) // _NUM_BLOCKS)
        )
        yield pa.record_batch({"block": np.arange(_NUM_BLOCKS), "sums": blocks})


def _sum_blocks(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block] = totals.get(block, 0) + np.frombuffer(
                sums.as_buffer(), np.int64
            )
    if totals:
        yield pa.record_batch(
            {"block": [*totals], "sums": [x.tobytes() for x in totals.values()]}
        )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 1e-6)
