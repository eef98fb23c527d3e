"""Binary files of token ids, in ascending ``doc_id`` order.

Token ids are replaced by their corpus-wide frequency rank, so the most frequent ones take a single
byte in the ``varbyte`` encoding. The output layout is::

    ranks.bin     the token id of each rank, as little-endian unsigned 32-bit integers
    files/*.bin   the encoded documents
    manifest/     a Parquet table with each file's name, order, counts and starting token offset

A file contains the magic bytes ``TWTOKEN1``, its document count as a 64-bit integer, one
``_INDEX_ENTRY_DTYPE`` record per document, all control bytes, and all data bytes. Tasks write to
unique file names and only files in the manifest are read, so failed or duplicate task attempts are
safe. Executors access the files through ``pyarrow.fs``, which supports shared mounts, HDFS, S3 and
GCS.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillwatch.llm import varbyte
from tillwatch.llm.batches import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    weighted_slices,
)
from tillwatch.llm.prefix_sums import with_prefix_sums
from tillwatch.llm.tokenizing import TOKEN_DTYPE, Vocabulary
from tillwatch.llm.workers import Batches, map_batches
from tillwatch.operators.skew import with_bucket_index
from tillwatch.runtime import files
from tillwatch.runtime.scratch import materialise, scratch_scope
from tillwatch.runtime.settings import get_shuffle_partitions
from tillwatch.sources.commits import get_published_dir, publishing

_MAGIC = b"TWTOKEN1"
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("tokens", "<u4"), ("data_bytes", "<u4"), ("no_id", "?")]
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 24,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and publish the files at ``location``.

    Null or blank text produces only ``end_id``. Duplicate rows are preserved. Null document ids
    sort first, and rows with the same id are ordered by a hash of their tokens. Frequency ties are
    broken by token id. Empty input produces an empty manifest. Other columns are ignored. Readers
    see the previous version at ``location`` until the new one is complete.

    Args:
        file_tokens: token count at which to roll over to a new file. Documents are never split.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.from_file(spark, tokenizer_path)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    tokenize = partial(_tokenize, vocabulary=vocabulary, end_id=end_id)
    with publishing(spark, location) as folder, scratch_scope(spark):
        folder = files.qualify_path(spark, folder)
        tokenized = map_batches(texts, tokenize, "doc_id long, tokens long, ids binary")
        tokenized = materialise(
            tokenized.withColumn("tie", xxhash64("ids")), "tokens", "zstd"
        )
        ranked_ids = _ids_by_frequency(tokenized)
        files.create_file(
            spark, posixpath.join(folder, "ranks.bin"), ranked_ids.tobytes()
        )

        file_stats = map_batches(
            _encode_and_sort(tokenized, ranked_ids),
            partial(_write_files, folder=folder, file_tokens=file_tokens),
            "file string, task long, number long, documents long, tokens long",
        )
        file_stats = materialise(file_stats, "token-files")
        manifest = with_prefix_sums(
            file_stats, ["task", "number"], {"tokens": col("tokens")}
        )
        manifest = manifest.select(
            *file_stats.columns, col("tokens_before").alias("start")
        )
        manifest.write.parquet(posixpath.join(folder, "manifest"))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read and decode the token files at ``location``.

    Returns:
        One row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens``, and
        ``ids`` (the original token ids, as little-endian unsigned 32-bit integers).
    """
    folder = files.qualify_path(spark, get_published_dir(spark, location))
    manifest = spark.read.parquet(posixpath.join(folder, "manifest"))
    return map_batches(
        manifest.select("file", "start").repartitionByRange(
            get_shuffle_partitions(spark), "start"
        ),
        partial(_read_files, folder=folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _tokenize(batches: Batches, vocabulary: Vocabulary, end_id: int) -> Batches:
    for doc_ids, token_ids, counts in vocabulary.encode(batches, end_id):
        packed_ids = to_binary_array(token_ids, lengths_to_offsets(counts))
        yield pa.record_batch({"doc_id": doc_ids, "tokens": counts, "ids": packed_ids})


def _iter_token_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for row_slice in weighted_slices(batch["tokens"].to_numpy(), _TOKENS_PER_BATCH):
            yield batch[row_slice], get_binary_buffers(batch["ids"][row_slice])[0].view(
                TOKEN_DTYPE
            )


def _ids_by_frequency(tokenized: DataFrame) -> np.ndarray:
    """Return token ids in descending order of frequency.

    Counts are pre-aggregated per task, and the collected result is bounded by the vocabulary size.
    """

    def count_tokens(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for _, token_ids in _iter_token_batches(batches):
            counts = np.bincount(token_ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": seen_ids, "uses": totals[seen_ids]})

    counts = map_batches(
        tokenized.select("tokens", "ids"), count_tokens, "id long, uses long"
    )
    totals = counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    ranked = totals.sort_by([("uses", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype(TOKEN_DTYPE)


def _encode_and_sort(tokenized: DataFrame, ranked_ids: np.ndarray) -> DataFrame:
    """Varbyte-encode the token ranks, then range-partition and sort the documents.

    Encoding first reduces the shuffle to a third of the bytes. Partition boundaries are computed
    from the keys alone, because Spark's range sampling would otherwise run the encoding twice.
    """
    spark = tokenized.sparkSession
    sort_cols = ("doc_id", "tie")
    ranks = np.zeros(ranked_ids.max(initial=0) + 1, TOKEN_DTYPE)
    ranks[ranked_ids] = np.arange(len(ranked_ids))
    broadcast_ranks = spark.sparkContext.broadcast(ranks)

    def encode_batches(batches: Batches) -> Batches:
        for batch, token_ids in _iter_token_batches(batches):
            counts = batch["tokens"].to_numpy()
            control, data = varbyte.encode(broadcast_ranks.value[token_ids], counts)
            offsets = lengths_to_offsets(varbyte.control_lengths(counts))
            yield (
                batch.drop_columns("ids")
                .append_column("control", to_binary_array(control, offsets))
                .append_column(
                    "data",
                    to_binary_array(data, varbyte.data_offsets(control)[offsets]),
                )
            )

    num_partitions = get_shuffle_partitions(spark)
    sort_key = struct(*sort_cols)
    partitioned_keys = tokenized.select(*sort_cols).repartitionByRange(
        num_partitions, *sort_cols
    )
    max_keys = partitioned_keys.groupBy(spark_partition_id()).agg(
        F.max(sort_key).alias("last")
    )
    boundaries = materialise(
        max_keys.agg(sort_array(collect_list("last")).alias("cuts")), "cuts"
    )
    bucketed = with_bucket_index(
        tokenized, "part", sort_key, boundaries.scalar(), num_partitions, strictly=True
    )
    schema = f"{bucketed.drop('ids').schema.toDDL()}, control binary, data binary"
    encoded = map_batches(bucketed, encode_batches, schema)
    return encoded.repartitionById(num_partitions, "part").sortWithinPartitions(
        *sort_cols
    )


def _write_files(batches: Batches, folder: str, file_tokens: int) -> Batches:
    file_system, root = _resolve_filesystem(folder)
    partition_id = TaskContext.get().partitionId()
    for file_index, table in enumerate(_split_into_file_tables(batches, file_tokens)):
        entries = np.empty(len(table), _INDEX_ENTRY_DTYPE)
        entries["doc_id"] = table["doc_id"].fill_null(0)
        entries["no_id"] = pc.is_null(table["doc_id"])
        entries["tokens"] = table["tokens"]
        entries["data_bytes"] = pc.binary_length(table["data"])
        file_name = f"files/{partition_id:06d}-{file_index:04d}-{uuid4().hex}.bin"
        file_system.create_dir(posixpath.join(root, "files"))
        with file_system.open_output_stream(posixpath.join(root, file_name)) as stream:
            stream.write(
                _MAGIC + len(entries).to_bytes(8, "little") + entries.tobytes()
            )
            for chunk in (*table["control"].chunks, *table["data"].chunks):
                stream.write(get_binary_buffers(chunk)[0])
        counts = {"documents": len(entries), "tokens": int(entries["tokens"].sum())}
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, "task": partition_id, "number": file_index, **counts}]
        )


def _split_into_file_tables(batches: Batches, file_tokens: int) -> Iterator[pa.Table]:
    buffered_batches, buffered_tokens = [], 0
    for batch in batches:
        counts = batch["tokens"].to_numpy()
        for row_slice in weighted_slices(counts, min(file_tokens, _TOKENS_PER_BATCH)):
            buffered_batches.append(batch[row_slice])
            buffered_tokens += counts[row_slice].sum()
            if buffered_tokens >= file_tokens:
                yield pa.Table.from_batches(buffered_batches)
                buffered_batches, buffered_tokens = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _read_files(batches: Batches, folder: str) -> Batches:
    file_system, root = _resolve_filesystem(folder)

    def read_bytes(file_name: str) -> bytes:
        with file_system.open_input_file(posixpath.join(root, file_name)) as stream:
            return stream.read()

    ranked_ids = np.frombuffer(read_bytes("ranks.bin"), TOKEN_DTYPE)
    for batch in batches:
        for manifest_row in batch.to_pylist():
            yield from _decode_file(
                read_bytes(manifest_row["file"]), ranked_ids, manifest_row["start"]
            )


def _decode_file(content: bytes, ranked_ids: np.ndarray, start_offset: int) -> Batches:
    if not content.startswith(_MAGIC):
        raise ValueError("This is not a token file")
    header_size = len(_MAGIC) + 8
    num_docs = int.from_bytes(content[len(_MAGIC) : header_size], "little")
    entries = np.frombuffer(content, _INDEX_ENTRY_DTYPE, num_docs, header_size)
    counts = entries["tokens"].astype(np.int64)
    token_offsets = start_offset + lengths_to_offsets(counts)
    control_offsets = (
        header_size
        + entries.nbytes
        + lengths_to_offsets(varbyte.control_lengths(counts))
    )
    section_offsets = control_offsets, control_offsets[-1] + lengths_to_offsets(
        entries["data_bytes"]
    )
    raw_bytes = np.frombuffer(content, np.uint8)
    doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["no_id"].copy())
    for row_slice in weighted_slices(counts, _TOKENS_PER_BATCH):
        control, data = (
            raw_bytes[offsets[row_slice.start] : offsets[row_slice.stop]]
            for offsets in section_offsets
        )
        token_ids = ranked_ids[varbyte.decode(control, data, counts[row_slice])]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_slice],
                "start": token_offsets[row_slice],
                "n_tokens": counts[row_slice],
                "ids": to_binary_array(
                    token_ids, lengths_to_offsets(counts[row_slice])
                ),
            }
        )


def _resolve_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    if hadoop_path.startswith("file:"):
        return fs.LocalFileSystem(), hadoop_path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", hadoop_path))
