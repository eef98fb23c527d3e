"""Tests that shards are contiguous, balanced and complete."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tillwatch.llm.sharding import assign_shards, write_shards

HOT_TEXT = generate_text(0, 30)
ROWS = make_document_rows(
    [
        *[generate_text(n % 500 + 1, 10) for n in range(2000)],
        generate_text(0, 80),
        *[HOT_TEXT] * 1000,
    ]
)


@pytest.fixture(scope="module")
def placed(spark):
    return assign_shards(documents(spark, ROWS), 16).sort("shard", "slot").collect()


def assert_contiguous(assignments):
    counts = Counter(row.shard for row in assignments)
    assert [row.slot for row in assignments] == [
        slot for n in counts.values() for slot in range(n)
    ]
    assert [row.position for row in assignments] == [
        0,
        *accumulate(row.size for row in assignments[:-1]),
    ]


def test_shards_are_balanced_despite_duplicate_text_skew(placed):
    assert_contiguous(placed)
    sizes = [
        sum(row.size for row in placed if row.shard == shard) for shard in range(16)
    ]
    assert all(
        abs(size - sum(sizes) / 16) <= max(row.size for row in placed) for size in sizes
    )


def test_small_duplicate_groups_are_colocated(placed):
    shards_per_text = Counter(
        text for text, _ in {(ROWS[row.doc_id][1], row.shard) for row in placed}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [HOT_TEXT]


def test_written_shards_contain_assigned_rows_in_slot_order(spark, placed, tmp_path):
    write_shards(
        documents(spark, ROWS[::-1]).repartition(7), str(tmp_path / "shards"), 16
    )
    for shard in range(16):
        paths = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        written_rows = [
            row for path in paths for row in pq.read_table(path).to_pylist()
        ]
        expected = [ROWS[row.doc_id][:2] for row in placed if row.shard == shard]
        assert [(row["doc_id"], row["text"]) for row in written_rows] == expected


@pytest.mark.parametrize("shared_id", [None, 7])
def test_rows_with_duplicate_id_and_text_are_distributed_evenly(
    spark, tmp_path, shared_id
):
    rows = make_document_rows(f"{n:04}" for n in range(400))
    rows += [(shared_id, "same", "aa", f"source {n}") for n in range(400)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 8)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select("doc_id", "text", "lang", "source"), rows)
    assert_same_rows(
        written_df.groupBy("shard").count(), [(shard, 100) for shard in range(8)]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_written_rows_match_assignments_with_empty_shards(spark, tmp_path, rows):
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 9)
    written_rows = [
        (doc_id, int(path.parent.name.removeprefix("shard=")))
        for path in tmp_path.glob("shards/shard=*/*.parquet")
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert_same_rows(
        written_rows, assign_shards(documents(spark, rows), 9).select("doc_id", "shard")
    )


def test_assigns_shards_to_edge_case_rows(spark):
    assignments = (
        assign_shards(documents(spark, EDGE_CASE_ROWS), 4)
        .sort("shard", "slot")
        .collect()
    )
    assert_contiguous(assignments)
    contents = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_ROWS]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in assignments],
        [
            (doc_id, len(content) + 1, zlib.crc32(content))
            for doc_id, content in contents
        ],
    )
    assert assign_shards(documents(spark, []), 4).isEmpty()
