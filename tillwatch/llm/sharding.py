"""Contiguous shards of near-equal size in bytes.

Documents are sorted by a hash of their text, which gives a deterministic pseudo-random order and
keeps identical texts adjacent. Prefix sums give each document's global byte offset, and shard
boundaries are placed at equal intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from tillwatch.llm.expressions import digest, null_to_empty
from tillwatch.llm.prefix_sums import with_prefix_sums
from tillwatch.operators.skew import with_bucket_index
from tillwatch.runtime.scratch import materialise, scratch_scope

# A group of identical texts no larger than this fraction of a shard is never split across shards.
_MAX_UNSPLIT_GROUP_FRACTION = 0.001

_TIEBREAK_COLUMNS = ("doc_id", "row_key")
_SORT_COLUMNS = ("text_digest", *_TIEBREAK_COLUMNS)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Assign each document a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    A document's size is its UTF-8 byte length plus one; null text counts as empty. A group of
    identical texts goes to the shard that contains its midpoint. A group can be split only if it is
    larger than both the largest document and 0.1% of a shard, so no shard deviates from the mean
    size by more than the greater of the two. With very few or very long documents, shards may be
    empty.

    Identical texts are ordered by ``doc_id``, nulls first. Duplicate rows each get a slot, empty
    input returns no rows, and other columns are ignored.

    Returns:
        ``doc_id``, ``text_digest``, ``text_crc32``, ``size``, ``position`` (the document's byte
        offset across all shards), ``shard`` and ``slot``.
    """
    return _assign_positions(
        materialise(docs.select(*_placement_columns()), "sizes"), shards
    ).drop("row_key")


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write all columns to a new directory as Parquet, partitioned by ``shard``.

    Shard assignment matches ``assign_shards``. Reading a shard's files in name order returns its
    documents in slot order. Texts are shuffled once, and multiple tasks write each shard in
    parallel. An existing ``shard`` column is replaced.
    """
    sort_key = struct(*_SORT_COLUMNS)
    with scratch_scope(docs.sparkSession):
        keyed_docs = docs.drop("shard").select(
            *_placement_columns(), struct("*").alias("row")
        )
        keyed_docs = materialise(keyed_docs, "documents")
        # Shards are contiguous, so their first rows determine every row's shard without a join.
        first_rows = _assign_positions(keyed_docs.drop("row"), shards).filter(
            col("slot") == 0
        )
        boundary_array = sort_array(
            collect_list(struct("shard", sort_key.alias("start")))
        )
        boundaries = materialise(first_rows.agg(boundary_array.alias("cuts")), "cuts")
        shard_ids, start_keys = (
            boundaries.select(f"cuts.{field}").scalar() for field in ("shard", "start")
        )
        sharded = with_bucket_index(
            keyed_docs.repartitionByRange(*_SORT_COLUMNS),
            "begun",
            sort_key,
            start_keys,
            shards,
        )
        sharded = sharded.withColumn("shard", element_at(shard_ids, col("begun")))
        sorted_docs = sharded.sortWithinPartitions("shard", *_SORT_COLUMNS)
        sorted_docs.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def _placement_columns() -> list[Column]:
    """Return the sharding columns. Once materialised, ``row_key`` distinguishes duplicate rows."""
    text_bytes = null_to_empty("text").cast("binary")
    return [
        col("doc_id"),
        digest(text_bytes).alias("text_digest"),
        crc32(text_bytes).alias("text_crc32"),
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        monotonically_increasing_id().alias("row_key"),
    ]


def _assign_positions(doc_sizes: DataFrame, shards: int) -> DataFrame:
    if shards < 1:
        raise ValueError("There must be at least one shard")
    total_bytes, max_doc_bytes = (
        value or 1 for value in doc_sizes.agg(F.sum("size"), F.max("size")).first()
    )

    offsets = with_prefix_sums(
        _with_split_keys(
            doc_sizes,
            max(max_doc_bytes, _MAX_UNSPLIT_GROUP_FRACTION * total_bytes / shards),
        ),
        order=["text_digest", "cut_point"],
        amounts={"bytes": col("size"), "rows": lit(1)},
        tie_order=_TIEBREAK_COLUMNS,
    )
    doubled_midpoint = "cast(bytes_before_run + bytes_after_run AS decimal(25))"
    shard = expr(
        f"cast({doubled_midpoint} * {shards} div {2 * total_bytes} AS int)"
    ).alias("shard")
    position = col("bytes_before").alias("position")
    sharded = materialise(
        offsets.select(*doc_sizes.columns, position, shard, "rows_before"), "shards"
    )
    first_rows = sharded.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    slot = (col("rows_before") - col("first_row")).alias("slot")
    joined = sharded.join(broadcast(first_rows), "shard")
    return joined.select(*doc_sizes.columns, "position", "shard", slot)


def _with_split_keys(doc_sizes: DataFrame, max_group_bytes: float) -> DataFrame:
    """Add ``cut_point``, a per-row split key set only for oversized groups of identical texts.

    At most ``shards / _MAX_UNSPLIT_GROUP_FRACTION`` groups can exceed ``max_group_bytes``, which
    bounds the broadcast size.
    """
    oversized = (
        doc_sizes.groupBy("text_digest")
        .agg((F.sum("size") > max_group_bytes).alias("is_oversized"))
        .filter("is_oversized")
    )
    flagged = doc_sizes.join(broadcast(oversized), "text_digest", "left")
    split_key = when(col("is_oversized"), struct(*_TIEBREAK_COLUMNS))
    return flagged.select(*doc_sizes.columns, split_key.alias("cut_point"))
