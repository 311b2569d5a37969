"""Test that every query with a SQL equivalent matches its DuckDB result on a study with edge-case rows."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from pulsehouse.queries import sql
from pulsehouse.queries.catalog import QUERIES
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def results(request, spark, odd_study) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since query planning dominates the runtime on so little data."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, odd_study).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if sql.exists(name)])
def test_query_matches_sql(name, results, odd_duck):
    expected = odd_duck.sql(sql.build_statement(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "other",
    [
        {"key": [1, 2], "value": [0.5, 0.0]},
        {"key": [1, 2], "value": [0.5001, None]},
        {"key": [1, None], "value": [0.5, None]},
        {"key": [1.0, 2.0], "value": [0.5, None]},
        {"key": [1, 2, 2], "value": [0.5, None, None]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": [1, 2], "value": [0.5, None]}), pa.table(other)
        )
