"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_from_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact `median` per key from the frequency of each distinct non-null value.

    Working from counts makes the cost scale with a group's cardinality rather than its row count. For an
    even number of rows, the median is the mean of the two middle values.
    """
    key_window = Window.partitionBy(*keys)
    cumulative = counts.withColumns(
        {
            "up_to": F.sum(count_col).over(key_window.orderBy(value_col)),
            "half": F.sum(count_col).over(key_window) / 2,
        }
    )
    middle_values = cumulative.where(
        (F.col("up_to") >= F.col("half"))
        & (F.col("up_to") - F.col(count_col) <= F.col("half"))
    )
    return middle_values.groupBy(*keys).agg(
        F.avg(F.col(value_col).cast("double")).alias("median")
    )
