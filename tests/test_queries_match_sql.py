"""Tests that every query with a reference SQL statement returns the same result as DuckDB."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.compare import assert_matches_sql
from tillwatch import plans

# Names of the Spark session and data directory fixtures for each scenario.
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "cramped": ("cramped", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}

# Test cases in which the query must reject its input.
EXPECTED_ERRORS = {"empty-csv_to_database": FileNotFoundError}


def _discover_query_cases() -> dict[str, tuple[Callable, str]]:
    """Pair each query with the constant of the same name in its sibling ``_sql`` module."""
    cases = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("shared_sql"):
            statements = vars(importlib.import_module(module.name))
            queries = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, query in queries.items():
                is_query = "data_dir" in getattr(query, "__annotations__", ())
                if is_query and name.upper() in statements and not name.startswith("_"):
                    cases[name] = (query, statements[name.upper()])
    return cases


QUERY_CASES = _discover_query_cases()


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since each uses only one core."""
    spark, data_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    selected_tests = {item.name for item in request.session.items}

    def compare(query: Callable, sql: str) -> None:
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare, *query_case)
        for name, query_case in QUERY_CASES.items()
        if f"test_query_matches_sql[{request.param}-{name}]" in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_CASES)
def test_query_matches_sql(comparisons, name, request):
    expected_error = EXPECTED_ERRORS.get(request.node.callspec.id)
    with pytest.raises(expected_error) if expected_error else nullcontext():
        comparisons[name].result()
