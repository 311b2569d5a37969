"""Test that every query runs on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from pulsehouse.queries.catalog import QUERIES
from pulsehouse.sources.inputs import INPUTS
from tests.builders import table

# Reports whose row count is determined by their list of factors, regardless of the input.
FIXED_ROW_COUNTS = {
    "happy_sad_morning_contrast": 8,
    "mood_lagged_effects": 16,
    "mood_factor_regression": 12,
}


def test_empty_study_returns_empty_results(spark, tmp_path):
    for source in INPUTS:
        pq.write_table(table(source, []), source.path_in(str(tmp_path)))
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda q: len(q(spark, str(tmp_path)).collect()), q)
            for name, q in QUERIES.items()
        }
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {
        name: outcome for name, outcome in outcomes.items() if outcome != 0
    } == FIXED_ROW_COUNTS
