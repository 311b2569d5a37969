"""Mergeable quantile sketches of non-negative numbers, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts values in bins whose bounds grow by a constant factor, and quantiles are accurate to within that
factor. The number of bins depends only on the value range. Merging sums the counts, so row order never affects results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_GROWTH = 1.01


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return the `count` of non-null values per `keys` and `bin`. Each bin is identified by its upper bound."""
    upper_bound = F.pow(BIN_GROWTH, F.ceil(F.log(value) / math.log(BIN_GROWTH)))
    binned = F.when(value > 0, upper_bound).otherwise(0.0)
    return df.where(value.isNotNull()).groupBy(*keys, binned.alias("bin")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same `keys` by summing their bin counts."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the `count` of values per `keys`, with one quantile column for each of the named `probabilities`."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bin")) / F.sum(
        "count"
    ).over(window)
    quantile_columns = [
        F.min(F.when(F.col("reached") >= probability, F.col("bin"))).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        merge(sketches, keys)
        .withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_columns)
    )
