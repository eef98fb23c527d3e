"""Text tokenization on executors, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwatch.llm.batches import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    split_words,
    text_slices,
)
from tillwatch.llm.workers import Batches

# Storage type of token ids in binary columns.
TOKEN_DTYPE = np.dtype("<u4")

_TEXT_BATCH_BYTES = 5 << 20
_TOKENIZER_BATCH_BYTES = 128 << 10
_REMEMBERED_WORDS = 1_500_000
_WHITESPACE_PROBE = (
    " It's  a\ttest,\n\nof 1 23 e.g., \r\n! ? \x0bodd\x0cgaps É \N{COMBINING TILDE} "
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast to the executors so that only the driver needs the file."""

    definition: Broadcast

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Vocabulary:
        return cls(spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")))

    def encode(
        self, batches: Batches, end_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column (null as empty) and append ``end_id`` to each document.

        Yields:
            For each slice of rows: ``doc_id`` values, flattened token ids and per-row token counts.
        """
        encoder = _get_encoder(self.definition.value)
        for batch in batches:
            for row_slice in text_slices(batch["text"], _TEXT_BATCH_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(
                    token_ids.astype(TOKEN_DTYPE), offsets[1:], end_id
                )
                yield batch["doc_id"][row_slice], ids_with_eos, np.diff(offsets) + 1


class Encoder:
    """Encodes full texts to the same ids as ``tokenizers``, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. Words repeat often, so in
    that case each distinct word is tokenized once and the result is stored in a bounded cache.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        words = _split_words(pa.array([_WHITESPACE_PROBE]))[0].to_pylist()
        per_word_pieces = [piece for word in words for piece in self._pieces(word)]
        self.drops_white_space = per_word_pieces == self._pieces(_WHITESPACE_PROBE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self.drops_white_space:
            words, counts = _split_words(texts)
            dict_encoded = words.dictionary_encode()
            data, offsets = get_binary_buffers(
                self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            )
            offsets = offsets[lengths_to_offsets(counts)]
        else:
            data, offsets = get_binary_buffers(self._ask(texts.fill_null("")))
        return data.view(self._id_type), offsets // self._id_type.itemsize

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces the model encodes independently."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, calling the tokenizer only for cache misses."""
        # Probe with the cached words so that the hash table is only as large as ``words``.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        word_ids = pa.concat_arrays([self._word_ids, self._ask(words.take(misses))])
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if (
            len(self._words) < _REMEMBERED_WORDS
            and self._words.nbytes < 32 * _REMEMBERED_WORDS
        ):
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _ask(self, texts: pa.Array) -> pa.Array:
        encoded_chunks = [pa.array([], pa.binary())]
        for row_slice in text_slices(texts, _TOKENIZER_BATCH_BYTES):
            strings = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            token_ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(token_ids), self._id_type)
            encoded_chunks.append(
                to_binary_array(
                    flat_ids,
                    lengths_to_offsets(np.fromiter(map(len, token_ids), np.int64)),
                )
            )
        return pa.concat_arrays(encoded_chunks)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, separating commas and periods to improve the cache hit rate."""
    data, offsets = get_binary_buffers(texts.fill_null(""))
    punct_indices = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    punct_indices = punct_indices[
        (data[punct_indices - 1] >= ord("a")) & (data[punct_indices - 1] <= ord("z"))
    ]
    spaced_texts = to_binary_array(
        np.insert(data, punct_indices, ord(" ")),
        offsets + punct_indices.searchsorted(offsets),
    )
    return split_words(spaced_texts.view(pa.string()))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Cache one encoder per worker process, so that its word cache is reused."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
