"""Tests that calibrated scores match a sequential pool adjacent violators (PAVA) reference."""

from __future__ import annotations

from itertools import groupby

import pytest

from tests.compare import assert_same_rows, connect
from tillwatch.operators.calibration import calibrate
from tillwatch.plans.evaluation import calibrate_scores
from tillwatch.plans.evaluation_sql import SCORE_STEPS
from tillwatch.runtime.frames import create_local_dataframe


def isotonic_rates(counts: list[tuple[int, int]]) -> list[float]:
    blocks = []
    for num_rows, num_fraudsters in counts:
        block = (num_rows, num_fraudsters, 1)
        while blocks and blocks[-1][1] * block[0] > block[1] * blocks[-1][0]:
            block = tuple(map(sum, zip(block, blocks.pop())))
        blocks.append(block)
    return [
        num_fraudsters / num_rows
        for num_rows, num_fraudsters, num_steps in blocks
        for _ in range(num_steps)
    ]


@pytest.mark.parametrize(
    ("session", "tables"),
    [("spark", "sample_dir"), ("cramped", "awkward_dir"), ("spark", "empty_dir")],
)
def test_logged_runs_match_brute_force(request, session, tables):
    spark, data_dir = map(request.getfixturevalue, (session, tables))
    with connect(data_dir) as connection:
        steps = connection.sql(SCORE_STEPS).fetchall()
    expected = []
    for _, run_steps in groupby(steps, lambda step: step[:2]):
        run_steps = list(run_steps)
        expected += [
            (*step, rate)
            for step, rate in zip(run_steps, isotonic_rates([x[3:] for x in run_steps]))
        ]
    assert_same_rows(calibrate_scores(spark, data_dir), expected)


def test_calibration_handles_ties_invalid_scores_and_null_run_key(spark):
    rows = [
        (None, 0.0, -1),
        (None, 0.2, 1),
        (None, 0.5, -1),
        (None, 0.5, -1),
        (None, 1.0, 1),
    ]
    rows += [(None, score, 1) for score in (None, float("nan"), -0.1, 1.1)] + [
        ("clean", 0.9, -1)
    ]
    predictions_df = create_local_dataframe(
        spark, rows, "name string, score double, label int"
    )
    assert_same_rows(
        calibrate(predictions_df, ["name"]),
        [
            (None, 0.0, 1, 0, 0.0),
            (None, 0.2, 1, 1, 1 / 3),
            (None, 0.5, 2, 0, 1 / 3),
            (None, 1.0, 1, 1, 1.0),
            ("clean", 0.9, 1, 0, 0.0),
        ],
    )
