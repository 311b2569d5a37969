"""Helpers for comparing Spark results against DuckDB and brute-force reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pulsehouse.sources.inputs import INPUTS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each input in `data_dir` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for source in INPUTS:
        path = Path(source.path_in(data_dir))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(source.name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = pa.array(
                np.isclose(
                    actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
                )
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False)
        mismatch = pc.index(
            pc.or_(is_equal, pc.and_(actual_col.is_null(), expected_col.is_null())),
            False,
        ).as_py()
        assert (
            mismatch < 0
        ), f"{name}: {actual.slice(mismatch, 1).to_pylist()} != {expected.slice(mismatch, 1).to_pylist()}"


def check_neighbours(
    owners: np.ndarray, vectors: np.ndarray, result: pd.DataFrame, k: int
) -> float:
    """Validate `find_nearest_neighbours` output whose items are row indices, and return its recall."""
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    distances[owners[:, None] == owners] = np.inf
    expected_counts = np.minimum(np.isfinite(distances).sum(axis=1), k)
    items = result["item"].to_numpy()
    assert np.array_equal(np.bincount(items, minlength=len(owners)), expected_counts)
    assert not result.duplicated(["item", "neighbour_item"]).any()
    assert np.allclose(
        result.distance, distances[items, result.neighbour_item], rtol=0, atol=1e-9
    )
    sorted_result = result.sort_values(
        ["item", "distance", "neighbour_owner", "neighbour_item"]
    )
    assert (sorted_result.place == sorted_result.groupby("item").cumcount() + 1).all()
    kth_distances = np.sort(distances, axis=1)[
        np.arange(len(owners)), expected_counts - 1
    ]
    return (result.distance <= kth_distances[items] + 1e-9).mean()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that rounding error cannot reorder rows that differ in them."""
    exact_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_cols = {
        name: np.round(table[name].to_numpy(), 6)
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
