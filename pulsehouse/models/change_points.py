"""Detect change points in each subject's mean daily steps using binary segmentation."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import consecutive_pairs, total


def segment_daily_steps(
    steps: DataFrame, min_days: int = 5, max_cost_ratio: Fraction = Fraction(85, 100)
) -> DataFrame:
    """Split the output of `compute_daily_steps` into segments of stable activity.

    A segment's cost is its sum of squared deviations. It is split at the lowest-cost point (the earliest on ties) that
    leaves at least `min_days` on each side, if the combined cost is below `max_cost_ratio` times the unsplit cost.
    A history has one value per date, so the date range bounds the size of the array that a task processes.
    """

    @F.pandas_udf("array<int>")
    def find_boundaries_udf(histories: pd.Series) -> pd.Series:
        return histories.map(
            lambda values: _find_segment_boundaries(
                values.tolist(), min_days, max_cost_ratio
            )
        )

    histories = steps.groupBy("subject_id").agg(
        F.sort_array(F.collect_list(F.struct("record_date", "num_steps"))).alias("days")
    )
    segmented = histories.withColumn(
        "boundaries", find_boundaries_udf("days.num_steps")
    )
    segment_days = F.slice(
        "days", F.col("before") + 1, F.col("after") - F.col("before")
    )
    return segmented.select(
        "*", F.inline(consecutive_pairs(F.col("boundaries")))
    ).select(
        "subject_id",
        F.array_min(segment_days.record_date).alias("segment_start"),
        F.array_max(segment_days.record_date).alias("segment_end"),
        F.size(segment_days).cast("bigint").alias("observed_days"),
        (total(segment_days.num_steps, "bigint") / F.size(segment_days)).alias(
            "mean_steps"
        ),
    )


def _find_segment_boundaries(
    values: Sequence[int], min_days: int, max_cost_ratio: Fraction
) -> list[int]:
    """Return the sorted indices at which segments start or end.

    Near-optimal splits are shortlisted in floating point; fractions then keep tie-breaking and the threshold check exact.
    """
    prefix_sums = [0, *accumulate(values)]
    prefix_squares = [0, *accumulate(value * value for value in values)]
    float_sums = np.array(prefix_sums, dtype=float)

    def find_candidate_splits(start: int, end: int) -> list[int]:
        splits = np.arange(start + min_days, end - min_days + 1)
        left = float_sums[splits] - float_sums[start]
        right = float_sums[end] - float_sums[splits]
        gains = left**2 / (splits - start) + right**2 / (end - splits)
        return splits[gains >= gains.max(initial=0) * (1 - 1e-12)].tolist()

    def cost(start: int, end: int) -> Fraction:
        num_days = end - start
        return Fraction(
            (prefix_squares[end] - prefix_squares[start]) * num_days
            - (prefix_sums[end] - prefix_sums[start]) ** 2,
            num_days,
        )

    boundaries = [0, len(values)]
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        candidates = [
            (cost(start, split) + cost(split, end), split)
            for split in find_candidate_splits(start, end)
        ]
        min_cost, split = min(candidates, default=(None, None))
        if split is not None and min_cost < max_cost_ratio * cost(start, end):
            boundaries.append(split)
            pending += [(start, split), (split, end)]
    return sorted(boundaries)
