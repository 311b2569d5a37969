"""Tests for word hashing, sharded key counts, connected components, sketches and scratch tables."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsehouse.llm import sketches
from pulsehouse.llm.components import connected_components
from pulsehouse.llm.key_counts import Shards
from pulsehouse.llm.scratch import ScratchDirectory
from pulsehouse.llm.tokens import Words, split_batches, dense_ranks
from tests.llm.corpora import find_connected_components, split_words

TEXT_LISTS_STRATEGY = st.lists(
    st.none()
    | st.text("abAB é\x00\n😀", max_size=60)
    | st.text("ab", min_size=7, max_size=26),
    max_size=6,
)


def has_same_grouping(values: list, hashes: np.ndarray) -> bool:
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@given(TEXT_LISTS_STRATEGY)
@settings(deadline=None, database=None)
def test_hashes_match_iff_words_or_ngrams_match(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = list(map(split_words, texts))
    assert words.counts.tolist() == list(map(len, expected))
    assert has_same_grouping(
        [word for tokens in expected for word in tokens], words.hashes
    )
    ngrams = [
        tuple(tokens[i : i + 3])
        for tokens in expected
        if tokens
        for i in range(max(len(tokens) - 2, 1))
    ]
    assert has_same_grouping(ngrams, words.windows(3, keep_short=True)[1])


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
@settings(deadline=None, database=None)
def test_dense_ranks_handles_hashes_differing_only_in_low_bits(values):
    hashes = np.array(values, dtype=np.uint64)
    assert np.array_equal(
        dense_ranks(hashes), np.unique(hashes, return_inverse=True)[1]
    )


def test_split_batches_preserves_rows():
    batch = pa.record_batch({"text": ["a" * 7, None, "b" * 50, "c", "d" * 9, "e"]})
    chunks = list(split_batches([batch, batch.slice(0, 0)], 10))
    assert len(chunks) == 3
    assert pa.Table.from_batches(chunks).to_pydict() == batch.to_pydict()


def test_each_shard_receives_global_key_counts(spark):
    def count_keys(shard):
        return np.unique(shard["key"].to_numpy().view(np.uint64), return_counts=True)

    def attach_totals(shard, totals):
        return pa.table({"key": count_keys(shard)[0].view(np.int64), "total": totals})

    df = spark.range(3000).select(
        "id", F.xxhash64(F.expr("if(id % 3 = 0, 0, id % 700)")).alias("key")
    )
    totals_df = Shards.deal(df, F.col("id"), text_bytes=19, shard_bytes=1).with_counts(
        count_keys, attach_totals, "key long, total long"
    )
    assert set(map(tuple, totals_df.collect())) == set(
        Counter(row.key for row in df.collect()).items()
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(60)] + [
        (1500, n) for n in range(1000, 2000) if n != 1500
    ]
    edges += [tuple(rng.sample(range(3000, 3200), 2)) for _ in range(120)]
    with ScratchDirectory(spark) as scratch:
        actual = connected_components(
            spark.createDataFrame(edges * 2 + [(7, 7)], "a long, b long"), scratch
        ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(row.node for row in actual) == sorted(expected)
    assert all(row.component in expected[row.node] for row in actual)
    assert len({row.component for row in actual}) == len(set(expected.values()))


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    df = spark.range(10_000).select(
        (F.col("id") % 7).alias("part"), (F.greatest("id", F.lit(999)) - 999).alias("x")
    )
    sketches_df = sketches.build_quantile_sketch(
        df.withColumn("all", F.lit(0)), ["all", "part"], F.col("x")
    )
    (quantiles,) = sketches.estimate_quantiles(
        sketches_df, ["all"], low=0.05, median=0.5, high=0.99
    ).collect()
    assert (quantiles["count"], quantiles.low) == (10_000, 0)
    assert (quantiles.median, quantiles.high) == pytest.approx((4000, 8900), rel=0.01)


def test_scratch_tables_are_cleaned_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), ScratchDirectory(spark) as scratch:
        file = Path(scratch.store(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
        raise ZeroDivisionError
    assert not file.parents[1].exists()
    assert file.parents[2].exists()
