"""Operators over rows that are ordered within a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from pulsehouse.session import materialize


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` per key. Unlike a ranking window, this aggregates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*df.columns)


def add_preceding_max(
    df: DataFrame, keys: Sequence[str], order_by: str, **values: Column
) -> DataFrame:
    """Add a column per named value with its maximum over the preceding rows of the same key, sorted by `order_by`.

    A single window per key would send a hot key to one task. Instead, the rows are range-partitioned into slices
    of equal size; one window runs within each slice, and a second runs across slices on one row per key and
    slice. The checkpoint fixes the slice assignment, so both windows see the same slices after a retry.
    """
    sliced = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    slice_key = [*keys, "slice"]
    slice_max = sliced.groupBy(*slice_key).agg(
        *[F.max(value).alias(name) for name, value in values.items()]
    )
    prior_slices_max = slice_max.withColumns(
        {
            name: F.max(name).over(_preceding_rows_window(keys, "slice"))
            for name in values
        }
    )
    slice_window = _preceding_rows_window(slice_key, order_by)
    preceding_max = {
        name: F.greatest(F.col(name), F.max(value).over(slice_window))
        for name, value in values.items()
    }
    return (
        sliced.join(prior_slices_max, slice_key)
        .withColumns(preceding_max)
        .drop("slice")
    )


def group_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> GroupedData:
    """Group each key's overlapping spans (gaps and islands), returning groups keyed by `keys` and `chain`.

    A span joins a group if its `start` is at or before the `end` of any earlier span. All spans of a key go
    through one window partition, so callers should first pre-aggregate them to a count bounded by the time range.
    """
    preceding_max_end = F.max(end).over(_preceding_rows_window(keys, start))
    flagged = spans.withColumn(
        "opens_at",
        F.when(preceding_max_end.isNull() | (start > preceding_max_end), start),
    )
    group_start = F.max("opens_at").over(Window.partitionBy(*keys).orderBy(start))
    return flagged.withColumn("chain", group_start).groupBy(*keys, "chain")


def _preceding_rows_window(keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
