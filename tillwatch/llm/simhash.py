"""Near-duplicate text detection with SimHash.

Fingerprints are deduplicated, then bucketed using the pigeonhole principle: if two differ in at
most ``r`` bits and the bits are split into ``r + 1`` sets, they match on at least one set.
Oversized buckets are split recursively on the bits that still vary among their members. The search
is therefore exact, and each task compares a bounded number of fingerprints at a time.
``bit_planes`` compares fingerprints within buckets and emits only enough edges to preserve the
connected components.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillwatch.llm.batches import group_offsets, rebatch_by_group
from tillwatch.llm.bit_planes import BITS, link_within_buckets, to_bits
from tillwatch.llm.components import component_ids
from tillwatch.llm.expressions import let, null_to_empty, unique_column_name
from tillwatch.llm.workers import Batches, map_batches
from tillwatch.operators.joins import lookup_join, salted_join
from tillwatch.runtime.scratch import materialise

_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, bucket_size: int = 8192
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    Null and blank texts have fingerprint zero, which is matched like any other. Each input row
    produces one output row, including duplicates, and empty input returns no rows. A null
    ``doc_id`` is never the component id of a group that has a non-null id. Columns other than
    ``doc_id`` and ``text`` are ignored.

    Args:
        bucket_size: buckets larger than this are split. Affects work distribution, not results.

    Returns:
        ``doc_id``, ``text_hash`` (which distinguishes rows that share an id), ``fingerprint`` (a
        signed long) and ``component_id`` (the smallest ``doc_id`` in the group).
    """
    if shingle_words < 1 or not 0 <= radius < BITS or bucket_size < 2**radius:
        raise ValueError(
            "Shingles need a word, and buckets room for 2 ** radius fingerprints"
        )
    fingerprints = materialise(fingerprint_texts(docs, shingle_words), "fingerprints")
    nodes = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = materialise(
        nodes.agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints"
    )
    components = component_ids(nodes, link_fingerprints(nodes, radius, bucket_size))
    joined = salted_join(
        fingerprints, components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return joined.select(*fingerprints.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group, with all its columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties between rows with the same
    id and text are broken arbitrarily.
    """
    key_col = unique_column_name(docs, "_row")
    precedence = struct(isnull("doc_id"), "doc_id", "text_hash")
    canonical_keys = (
        simhash_groups(docs, shingle_words, radius)
        .groupBy("component_id", when(isnull("component_id"), col("fingerprint")))
        .agg(min_by(concat_ws(":", "doc_id", "text_hash"), precedence).alias(key_col))
    )
    keyed_docs = docs.withColumn(key_col, concat_ws(":", "doc_id", _text_hash()))
    # The join reuses the shuffle from dropDuplicates, so the texts are shuffled only once.
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(canonical_keys.select(key_col).hint("merge"), key_col)
        .drop(key_col)
    )


def fingerprint_texts(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``fingerprint`` of each document's full text."""

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            signed = np.array(fingerprints, np.uint64).view(np.int64)
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(signed)
            )

    texts = docs.select(
        col("doc_id").cast("long"),
        _text_hash(),
        null_to_empty("text").cast("binary").alias("text"),
    )
    return map_batches(
        texts, add_fingerprints, "doc_id long, text_hash long, fingerprint long"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text: the bits set in more than half of its shingle hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += to_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def link_fingerprints(nodes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Return enough edges (``node``, ``other``) to connect all nodes within ``radius`` bits."""
    buckets = _split_into_bounded_buckets(nodes, radius + 1, bucket_size)
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions(
        "bucket", "node"
    )
    return map_batches(
        sorted_buckets, partial(_link_buckets, radius=radius), "node long, other long"
    )


def _split_into_bounded_buckets(
    nodes: DataFrame, num_masks: int, bucket_size: int
) -> DataFrame:
    """Split until no bucket is oversized. Each split fixes more bits, so the loop terminates."""
    masks = array(*[lit(mask) for mask in _interleaved_masks(num_masks)])
    pending = nodes.select("node", lit(0).alias("bucket"), masks.alias("masks"))
    finished = []
    while True:
        entries = pending.select(
            "node", "bucket", explode("masks").alias("mask")
        ).select(
            xxhash64("bucket", "mask", col("node").bitwiseAND(col("mask"))).alias(
                "bucket"
            ),
            "node",
        )
        varying_bits = bit_or("node").bitwiseXOR(bit_and("node"))
        oversized = (
            entries.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > bucket_size)
            .select(
                "bucket",
                _split_bits_round_robin(col("varying"), num_masks).alias("masks"),
            )
        )
        oversized = materialise(oversized, "crowded-buckets")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, entries)
        flagged = materialise(lookup_join(entries, oversized, "bucket"), "buckets")
        finished.append(flagged.filter(isnull("masks")).drop("masks"))
        pending = flagged.filter(isnotnull("masks"))


def _interleaved_masks(num_masks: int) -> list[int]:
    masks = [
        sum(1 << bit for bit in range(mask_index, BITS, num_masks))
        for mask_index in range(num_masks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across ``num_masks`` masks."""

    def build_mask(set_bits: Column, mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return aggregate(
            assigned_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    single_bit_masks = expr(
        f"transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place))"
    )
    mask_indices = sequence(lit(0), lit(num_masks - 1))
    return let(
        F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0),
        lambda set_bits: transform(
            mask_indices, lambda mask_index: build_mask(set_bits, mask_index)
        ),
    )


def _link_buckets(batches: Batches, radius: int) -> Batches:
    for batch in rebatch_by_group(batches, "bucket"):
        nodes = batch["node"].to_numpy()
        bucket_offsets = group_offsets(batch["bucket"].to_numpy())
        targets = nodes[
            link_within_buckets(nodes.view(np.uint64), bucket_offsets, radius)
        ]
        has_edge = nodes != targets
        yield pa.record_batch({"node": nodes[has_edge], "other": targets[has_edge]})


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")
