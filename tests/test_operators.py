"""Test the generic operators against brute-force reference implementations."""

import random
import statistics

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulsehouse.operators.neighbours import find_nearest_neighbours
from pulsehouse.operators.ordered import group_overlapping_spans, add_preceding_max
from pulsehouse.operators.quantiles import median_from_counts
from pulsehouse.operators.regression import fit_fixed_effects
from tests.builders import collect_sorted_rows
from tests.comparing import check_neighbours
from tests.settings import overridden


def test_preceding_max_carries_across_partitions_of_a_hot_key(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), time, rng.choice([None, rng.randint(0, time)]))
        for time in range(600)
    ]
    expected = [
        (
            key,
            time,
            max(
                (v for k, t, v in rows if k == key and t < time and v is not None),
                default=None,
            ),
        )
        for key, time, _ in rows
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, time int, value int"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "9",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        result_df = add_preceding_max(df, ["key"], "time", earlier=F.col("value"))
        assert collect_sorted_rows(result_df, "key", "time", "earlier") == sorted(
            expected
        )


def test_spans_overlapping_the_same_long_span_form_one_group(spark):
    rows = [(1, 0, 10), (1, 1, 2), (1, 10, 11), (1, 12, 13), (1, 12, 12), (2, 5, 6)]
    spans_df = spark.createDataFrame(rows, "k int, a int, b int")
    merged_df = group_overlapping_spans(spans_df, ["k"], F.col("a"), F.col("b")).agg(
        F.max("b")
    )
    assert collect_sorted_rows(merged_df) == [(1, 0, 11), (1, 12, 13), (2, 5, 6)]


def test_median_from_counts(spark):
    rng = random.Random(5)
    groups = {key: [rng.randint(-3, 6) for _ in range(key)] for key in range(1, 25)}
    rows = [(key, value) for key, group in groups.items() for value in group]
    values_df = spark.createDataFrame(rows, "key int, value int")
    medians_df = median_from_counts(
        values_df.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_fixed_effects_flags_unidentifiable_coefficients(spark):
    rng = np.random.default_rng(0)
    base = pd.DataFrame(
        {
            "subject": np.arange(60) % 6,
            "a": rng.normal(size=60),
            "y": rng.normal(size=60),
        }
    )
    variants = {
        "free": rng.normal(size=60),
        "collinear": 0.1 * base.a + base.subject,
        "fixed per subject": base.subject / 7,
    }
    df = spark.createDataFrame(
        pd.concat(base.assign(case=case, b=b) for case, b in variants.items())
    )
    coefficients_df = fit_fixed_effects(df, ["case"], "subject", ["a", "b"], "y").where(
        "factor = 'b'"
    )
    assert collect_sorted_rows(
        coefficients_df.select("case", "unique", F.isnull("coefficient"))
    ) == [
        ("collinear", False, True),
        ("fixed per subject", False, True),
        ("free", True, False),
    ]


def search(spark, owners, vectors, **options):
    rows = [
        (int(owner), item, vector.tolist())
        for item, (owner, vector) in enumerate(zip(owners, vectors))
    ]
    points_df = spark.createDataFrame(
        rows, "owner bigint, item bigint, vector array<double>"
    )
    return find_nearest_neighbours(points_df, 5, **options).toPandas()


def test_knn_maintains_recall_with_duplicate_vectors_and_an_outlier_owner(spark):
    rng = np.random.default_rng(1)
    owners = rng.integers(1, 40, 1800)
    vectors = rng.normal(size=(1800, 8))
    vectors[:600] = vectors[0]
    owners[-50:], vectors[-50:] = 0, vectors[-50:] + 100
    assert (
        check_neighbours(
            owners, vectors, search(spark, owners, vectors, tile_size=60), 5
        )
        >= 0.9
    )


def test_knn_widens_search_when_too_few_candidates_from_other_owners(spark):
    rng = np.random.default_rng(2)
    owners = rng.integers(1, 40, 900)
    vectors = rng.normal(size=(900, 3))
    owners[:300], vectors[:300] = 0, vectors[:300] + 100
    check_neighbours(owners, vectors, search(spark, owners, vectors, reach=0.01), 5)


def test_knn_on_10k_points_has_high_recall_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(3)
    cluster_centres = rng.dirichlet(np.ones(24), 30)
    owners = rng.integers(0, 400, 10_000)
    vectors = np.array(
        [rng.dirichlet(1 + 60 * cluster_centres[owner % 30]) for owner in owners]
    )
    points_df = spark.createDataFrame(
        pa.table(
            {"owner": owners, "item": np.arange(len(owners)), "vector": list(vectors)}
        )
    )
    repartitioned_dfs = (
        points_df.repartition(2),
        points_df.repartition(7, "owner").sortWithinPartitions(F.desc("item")),
    )
    first, second = (
        find_nearest_neighbours(df, 5).orderBy("item", "place").toArrow()
        for df in repartitioned_dfs
    )
    assert first == second

    hits = []
    for item, distances in enumerate(first["distance"].to_numpy().reshape(-1, 5)):
        deltas = vectors[owners != owners[item]] - vectors[item]
        hits += list(
            distances**2
            <= np.partition(np.einsum("ij,ij->i", deltas, deltas), 4)[4] + 1e-12
        )
    assert np.mean(hits) >= 0.9


def test_knn_is_exact_when_reach_is_one(spark):
    rng = np.random.default_rng(4)
    owners = rng.integers(1, 40, 2500)
    vectors = rng.normal(size=(2500, 6))
    assert (
        check_neighbours(owners, vectors, search(spark, owners, vectors, reach=1), 5)
        > 0.9995
    )


@pytest.mark.parametrize("owners", [[1, 1, 2, 3], [1, 1, 1]])
def test_knn_handles_fewer_than_k_points(spark, owners):
    owners, vectors = np.array(owners), np.eye(len(owners))
    check_neighbours(owners, vectors, search(spark, owners, vectors), 5)
