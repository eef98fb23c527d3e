"""NumPy and Arrow helpers that keep task memory bounded regardless of Spark's batch size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices with a total weight of at most ``max_weight``. An oversized item gets its own."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 10_000
) -> Iterator[slice]:
    """Split a text column into slices of bounded size. Individual texts are never split."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return weighted_slices(np.maximum(byte_lengths, max_bytes // max_rows), max_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of rows. An empty segment sums to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=values.dtype
        )
    return sums


def group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the number of keys."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches.

    Each group is buffered in memory, so the caller must bound the group size.
    """
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        last_group_start = group_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending_group = batch.slice(last_group_start)
    if pending_group:
        yield pending_group


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace. Return the flattened words and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    )


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of ``values`` delimited by ``offsets`` as a zero-copy binary array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
