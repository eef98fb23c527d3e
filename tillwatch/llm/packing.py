"""Bin-pack documents into as few training sequences as possible, without unnecessary splits.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A
partition above its lower bound keeps its full sequences and releases the rest to be reshuffled and
repacked. A partition that meets its lower bound is provably optimal, so it releases only its
underfilled sequences, which it cannot fill locally. Packing stops once the total meets the lower
bound for the whole corpus. A new packing replaces the previous one only if it is no worse, so the
sequence count never increases.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.batches import to_binary_array, lengths_to_offsets, ranges
from tillwatch.llm.bins import best_fit_decreasing, lower_bound
from tillwatch.llm.expressions import unique_column_name
from tillwatch.llm.tokenizing import Vocabulary
from tillwatch.llm.workers import Batches, map_batches, prepare_executors
from tillwatch.runtime.scratch import materialise

_PLACEMENT_SCHEMA = (
    "key long, length long, sequence_id long, offset long, is_open boolean"
)
# A sequence is underfilled if more than this fraction of its capacity is unused.
_OPEN_BIN_SLACK = 0.01


@dataclass(frozen=True)
class PackingResult:
    """Pieces with their sequence assignments.

    Attributes:
        pieces: the packed rows, with ``sequence_id`` and a contiguous ``offset`` in that sequence.
        lower_bound: a lower bound on the sequence count of any packing of these pieces.
    """

    pieces: DataFrame
    sequence_count: int
    lower_bound: int

    def sequences(self) -> DataFrame:
        """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
        parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
        concatenated_ids = aggregate(
            "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
        )
        return (
            self.pieces.groupBy("sequence_id")
            .agg(parts.alias("parts"))
            .select(
                "sequence_id",
                concatenated_ids.alias("ids"),
                col("parts.doc_id").alias("doc_ids"),
                col("parts.offset").alias("offsets"),
            )
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split only if it exceeds ``capacity``.

    A null or blank text yields one piece containing only ``end_id``. Each row is a separate
    document, including duplicates and rows with a null ``doc_id``. Other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
        and ``ids`` as little-endian unsigned 32-bit integers.
    """
    vocabulary = Vocabulary.from_file(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        for doc_ids, token_ids, token_counts in vocabulary.encode(batches, end_id):
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = ranges(np.zeros_like(token_counts), piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_pieces: int = 50_000, exchanges: int = 4
) -> PackingResult:
    """Bin-pack rows by ``length`` into sequences of at most ``capacity``.

    All columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Duplicate rows are packed separately, and pieces of equal length are processed in
    stored order. Empty input produces no sequences.

    Args:
        partition_pieces: the approximate number of pieces packed per task.
        exchanges: the maximum number of repacking rounds. Stops early once the total meets the
            lower bound or a round saves no sequences. Every round leaves a complete packing.

    Raises:
        ValueError: a length is null, below 1 or above the capacity.
    """
    prepare_executors(pieces.sparkSession)
    key_col = unique_column_name(pieces, "_key")
    keyed = pieces.drop("sequence_id", "offset").withColumn(
        key_col, monotonically_increasing_id()
    )
    keyed = materialise(keyed, "pieces")
    counts = _length_counts(keyed, capacity)
    bound = lower_bound(counts)

    # Start with one sequence per piece.
    pending = keyed.select(
        col(key_col).alias("key"), "length", col(key_col).alias("sequence_id")
    )
    pending_pieces = pending_sequences = total_sequences = int(counts.sum())
    finalised = []
    for round_index in range(exchanges + 1):
        num_partitions = max(1, math.ceil(pending_pieces / partition_pieces))
        packed = materialise(
            _pack_partitions(pending, capacity, num_partitions, round_index), "packed"
        )
        is_open = col("is_open")
        is_first = col("offset") == 0
        stats = packed.agg(
            *map(count_if, (is_first, is_first & is_open, is_open))
        ).first()
        saved = pending_sequences - stats[0]
        total_sequences = total_sequences - saved
        pending_sequences = stats[1]
        pending_pieces = stats[2]
        finalised.append(packed.filter(~is_open))
        pending = packed.filter(is_open)
        if (
            total_sequences == bound
            or not pending_pieces
            or num_partitions == 1
            or (round_index and not saved)
        ):
            break

    placements = reduce(DataFrame.unionByName, finalised, pending)
    placements = placements.select(col("key").alias(key_col), "sequence_id", "offset")
    return PackingResult(
        keyed.join(placements.hint("merge"), key_col).drop(key_col),
        total_sequences,
        bound,
    )


def _length_counts(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}")
    return counts


def _pack_partitions(
    pending: DataFrame, capacity: int, num_partitions: int, round_index: int
) -> DataFrame:
    """Repartition and repack, keeping sequences intact so each partition starts validly packed."""
    partition_id = pmod(
        xxhash64(lit(round_index), "sequence_id"), lit(num_partitions)
    ).cast("int")
    assigned = pending.select(
        "key", "length", "sequence_id", partition_id.alias("partition")
    )
    grouped = assigned.repartitionById(num_partitions, "partition").groupBy("partition")
    return grouped.applyInArrow(
        lambda table: _repack(table, capacity), _PLACEMENT_SCHEMA
    )


def _repack(table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by("key")
    keys = table["key"].to_numpy()
    lengths = table["length"].to_numpy().astype(np.int64)
    previous_bins = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(best_fit_decreasing(lengths, capacity), previous_bins, key=np.max)
    exceeds_bound = bins.max() + 1 > lower_bound(
        np.bincount(lengths, minlength=capacity + 1)
    )

    order = np.lexsort((-lengths, bins))
    keys = keys[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_offsets = lengths_to_offsets(np.bincount(bins))
    token_offsets = lengths_to_offsets(lengths)
    slack = capacity - np.diff(token_offsets[bin_offsets])
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            "sequence_id": keys[bin_offsets[bins]],
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[bins]],
            "is_open": slack[bins]
            > (0 if exceeds_bound else _OPEN_BIN_SLACK * capacity),
        }
    )
