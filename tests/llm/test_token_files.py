"""Tests that token IDs match the reference tokenizer and round-trip through token files."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tillwatch.llm import tokenizing, varbyte
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.tokenizing import Encoder


def test_varbyte_encoding_matches_known_example():
    control, data = varbyte.encode(np.array([1, 256, 65536, 2**24, 255]), np.array([5]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0]
    with pytest.raises(ValueError, match="control bytes"):
        varbyte.decode(control, data[:-1], np.array([5]))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1))))
def test_varbyte_round_trips_arbitrary_runs(runs):
    values = np.array([value for run in runs for value in run], np.uint32)
    counts = np.array([len(run) for run in runs], np.int64)
    assert np.array_equal(
        varbyte.decode(*varbyte.encode(values, counts), counts), values
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(tokenizer, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 1500)
    path = Path(tokenizer).with_name(name)
    encoder = Encoder(path.read_text(encoding="utf-8"))
    assert encoder.drops_white_space == name.startswith("word")
    rng = random.Random(1)
    fragments = [
        *"aJİΣß1.,'   \n\t\x0b\x1c\x85\u00a0\u030c\u0301한",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(6):
        texts = [None] + ["".join(rng.choices(fragments, k=n % 40)) for n in range(300)]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [[*ids[start:stop].tolist(), 0] for start, stop in pairwise(offsets)]
        assert actual == [brute_force.token_ids(text, str(path), 0) for text in texts]


def test_edge_case_rows_round_trip(spark, tokenizer, tmp_path):
    rows = (
        make_document_rows(generate_text(n, n) for n in range(60)) + EDGE_CASE_ROWS
    )[::-1]
    write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer, end_id=2, file_tokens=500
    )
    [output_dir] = tmp_path.glob("data/*")
    # Simulate a partial file left by a task whose executor was lost.
    (output_dir / "files" / "000000-0000-lost.bin").write_bytes(b"TWTOKEN1 cut off")

    actual = read_token_files(spark, str(tmp_path)).sort("start").collect()
    expected = [(row[0], brute_force.token_ids(row[1], tokenizer, 2)) for row in rows]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, bytes(row.ids)) for row in actual],
        [(doc_id, len(ids), brute_force.packed(ids)) for doc_id, ids in expected],
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row.doc_id for row in actual[1:]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    token_counts = Counter(token for _, ids in expected for token in ids)
    ranked_tokens = sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert np.fromfile(output_dir / "ranks.bin", "<u4").tolist() == ranked_tokens
    assert (
        sum(path.stat().st_size for path in output_dir.glob("files/*"))
        < 1.3 * token_counts.total()
    )


def test_empty_table_round_trips(spark, tokenizer, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
