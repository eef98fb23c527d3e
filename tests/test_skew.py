"""Tests that skewed groups are split across tasks and still produce exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, expr, spark_partition_id, when

from tests.compare import assert_same_rows
from tillwatch.operators import skew, windows
from tillwatch.operators.joins import lookup_join, one_to_one_join, check_broadcast_size
from tillwatch.operators.quantiles import filter_below_quantile, exact_quantiles
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.settings import SLICE_ROWS

SCHEMA = "key string, value double, id int"


def make_rows():
    """Generate rows with two skewed keys (one null) and about half of the values tied."""
    rng = Random(3)
    keys = ["heavy"] * 20 + [None] * 10 + [f"light {i}" for i in range(30)]
    return [
        (rng.choice(keys), rng.choice([1.0, float(rng.randrange(-500, 500))]), row_id)
        for row_id in range(900)
    ]


ROWS = make_rows()
GROUPS = [
    list(group)
    for _, group in groupby(
        sorted(ROWS, key=lambda r: (str(r[0]), *r[1:])), key=lambda r: r[0]
    )
]


@pytest.fixture(params=["spark", "cramped"])
def rows(request):
    return create_local_dataframe(request.getfixturevalue(request.param), ROWS, SCHEMA)


def test_running_totals_match_brute_force(rows):
    totals = windows.with_running_totals(
        rows, ["key"], ["value", "id"], {"ids": col("id")}
    )
    expected = [
        (*row, running_total, sum(r[2] for r in group))
        for group in GROUPS
        for row, running_total in zip(group, accumulate(row[2] for row in group))
    ]
    assert_same_rows(totals, expected)


def test_previous_row_is_correct_across_slice_boundaries(rows):
    lagged_df = windows.with_previous_row(rows, ["key"], ["value", "id"])
    expected = [
        (row[2], group[index - 1][2] if index else None)
        for group in GROUPS
        for index, row in enumerate(group)
    ]
    assert_same_rows(lagged_df.select("id", "previous.id"), expected)


def test_quantiles_match_numpy(rows):
    probs = {"least": 0, "low": 0.013, "median": 0.5, "high": 0.99, "greatest": 1}
    expected = [
        (
            group[0][0],
            len(group),
            *np.quantile([r[1] for r in group], [*probs.values()]).tolist(),
        )
        for group in GROUPS
    ]
    assert_same_rows(exact_quantiles(rows, ["key"], "value", probs), expected)


def test_slices_exceed_target_size_by_at_most_one_row(cramped):
    df = create_local_dataframe(cramped, ROWS, SCHEMA)
    order_by = ["value", "id"]
    sliced_df = skew.find_skewed_groups(df, ["key"], order_by).cuts(order_by).apply(df)
    sizes = [
        row["count"] for row in sliced_df.groupBy("key", skew.SLICE).count().collect()
    ]
    assert sum(sizes) == len(ROWS)
    assert max(sizes) <= SLICE_ROWS.value(cramped) + 1


def test_sampling_detects_and_evenly_splits_skewed_group(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(1_200_000).withColumn("key", key)
    skewed_groups = skew.find_skewed_groups(df, ["key"], ["id"])
    assert [row["key"] for row in skewed_groups.slice_counts.collect()] == [-1]
    skewed_df = skewed_groups.cuts(["id"]).apply(df, only_heavy=True)
    max_slice_size = (
        skewed_df.groupBy(skew.SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 2 * SLICE_ROWS.default


def test_slices_grow_when_max_slices_is_reached(cramped, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 4)
    skewed_groups = skew.find_skewed_groups(
        create_local_dataframe(cramped, ROWS, SCHEMA), ["key"]
    )
    assert (
        sum(row[skew.SLICE_COUNT] for row in skewed_groups.slice_counts.collect())
        <= 2 * 4
    )


@pytest.mark.parametrize("generated_code", [True, False])
def test_row_numbering_scales_to_thousands_of_slices(spark, generated_code):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS.key, 25)
    session.conf.set("spark.sql.codegen.wholeStage", generated_code)
    df = session.range(150_000).withColumn("key", col("id") >= 0)
    numbered_df = windows.with_row_numbers(df, ["key"], ["id"])
    is_mismatch = (col("row_no") != col("id") + 1) | (col("group_size") != 150_000)
    assert numbered_df.filter(is_mismatch).count() == 0


@pytest.mark.parametrize("cuts", [[], [5], [1, 1, 4, 8], list(range(0, 14, 2))])
@pytest.mark.parametrize(
    ("strictly", "bisect"), [(False, bisect_right), (True, bisect_left)]
)
def test_bucket_index_matches_bisect(spark, cuts, strictly, bisect):
    df = create_local_dataframe(
        spark, [(n, cuts) for n in range(-1, 15)], "n int, cuts array<int>"
    )
    actual = skew.with_bucket_index(
        df, "passed", col("n"), col("cuts"), len(cuts), strictly
    )
    assert [row.passed for row in actual.collect()] == [
        bisect(cuts, n) for n in range(-1, 15)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cramped, how):
    df = create_local_dataframe(cramped, ROWS, SCHEMA)
    lookup = create_local_dataframe(
        cramped, [("heavy", 1), ("light 1", 2), (None, 3)], "key string, n int"
    )
    assert_same_rows(lookup_join(df, lookup, "key", how), df.join(lookup, "key", how))


def test_salted_lookup_spreads_identical_rows_across_partitions(cramped):
    session = cramped.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(1_600_000, numPartitions=32).select(
        (col("id") * 0).alias("id")
    )
    joined_df = lookup_join(skewed_df, session.range(10), "id")
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 1_600_000
    assert max(sizes) < 1_600_000 / 3


def fits_broadcast(df) -> bool:
    return check_broadcast_size(df)[1]


def test_only_tables_within_size_limit_are_broadcast(spark):
    large_df = spark.range(10_000_000)
    assert fits_broadcast(spark.range(10))
    assert fits_broadcast(large_df.filter("id < 10"))
    assert not fits_broadcast(large_df)


@pytest.mark.parametrize(
    "wide",
    [
        "repeat('x', 32000)",
        "array_repeat(id, 4000)",
        "map(1, repeat('x', 32000))",
        "struct(repeat('x', 32000))",
    ],
)
def test_lookup_with_few_but_wide_rows_is_not_broadcast(spark, wide):
    lookup = spark.range(1000).withColumn("wide", expr(wide))
    assert not fits_broadcast(lookup)
    joined_df = lookup_join(spark.range(10), lookup, "id")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_nothing_is_broadcast_when_broadcast_joins_are_disabled(cramped):
    assert not fits_broadcast(cramped.range(1))


def test_one_to_one_join_does_not_broadcast_large_arrays(spark):
    df = spark.range(200_000).withColumn("shares", array_repeat(col("id"), 1000))
    joined_df = one_to_one_join(df, spark.range(10_000_000), "id", "inner")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_filter_below_quantile_excludes_boundary_despite_float_error(spark):
    assert 100 * 0.07 > 7
    df = spark.range(101).select(col("id").cast("double").alias("value"))
    assert_same_rows(
        filter_below_quantile(df, "value", 0.07), [(float(n), 7.0) for n in range(7)]
    )
