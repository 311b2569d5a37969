"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per join key.

    Lookup tables grow with the study, so there is no broadcast hint: adaptive query execution (AQE) broadcasts
    small ones and otherwise splits skewed partitions. Skew handling applies only when both sides of the join
    read directly from a shuffle, which an aggregate on the same keys would prevent. Repartitioning
    `lookup_df` by a different hash restores that shuffle.
    """
    return df.join(lookup_df.repartition(F.xxhash64(*keys)), list(keys), how)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], num_salts: int = 16
) -> DataFrame:
    """Run a salted variant of `lookup_join` for data with unbounded rows per key, such as a subject's loads.

    Repeated loads compress so well that AQE, which measures partitions in bytes, is late to detect the skew.
    Salting spreads each key over several tasks up front, and AQE can still split those further.
    """
    salted_df = df.withColumn("salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_lookup_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_lookup_df, [*keys, "salt"], "left").drop("salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def complete_grid(results: DataFrame, **dimensions: Sequence[str | int]) -> DataFrame:
    """Return one row for every combination of the given key values, with nulls where `results` has no match.

    `results` must have at most one row per combination, so the grid bounds its size and it is safe to broadcast.
    """
    grid = results.sparkSession.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.drop("id").join(F.broadcast(results), list(dimensions), "left")
