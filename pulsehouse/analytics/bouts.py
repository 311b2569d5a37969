"""Detect continuous sedentary, workout and non-wear intervals.

Intervals are first detected within each daily payload. The per-subject window that merges them across
midnight then processes only those few intervals rather than the raw samples.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import bind_once, runs, struct_of
from pulsehouse.functions.clock import MINUTE, add_seconds, seconds_between
from pulsehouse.operators.ordered import group_overlapping_spans
from pulsehouse.session import materialize
from pulsehouse.sources.payloads import case_by_record_type, filter_record_types
from pulsehouse.staging.activity import (
    sample_duration_seconds,
    pack_current_series,
    parse_samples,
    join_samples_to_spans,
    non_null_samples,
)


def sedentary_bouts(payloads: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Return bouts of at least `min_minutes` covered by fully sedentary samples."""
    sedentary_intervals = _matching_intervals(
        non_null_samples(["sedentary"]),
        sample_duration_seconds(),
        lambda value, duration: value * MINUTE >= duration,
    )
    intervals = parse_samples(payloads, ["sedentary"]).unnest(sedentary_intervals)
    return _merge_into_bouts(intervals, min_minutes).withColumn(
        "bout_minutes", _bout_duration_seconds() / MINUTE
    )


def workout_bouts(
    payloads: DataFrame, min_cadence: int = 100, min_minutes: int = 10
) -> DataFrame:
    """Return bouts of at least `min_cadence` steps per minute, with their steps, distance and heart rate."""
    series = materialize(
        pack_current_series(payloads, ["steps", "distance", "heartrate"])
    )
    step_samples = F.arrays_zip(
        F.col("seconds").alias("second"), F.col("values").alias("value")
    )
    active_intervals = _matching_intervals(
        step_samples,
        F.col("covers"),
        lambda value, duration: value * MINUTE >= duration * min_cadence,
    )
    bouts = _merge_into_bouts(
        filter_record_types(series, ["steps"]).select(
            "subject_id", F.inline(active_intervals)
        ),
        min_minutes,
    )
    value = F.col("value")
    return (
        join_samples_to_spans(bouts, series, "bout_start", "bout_end")
        .groupBy(*bouts.columns)
        .agg(
            F.sum(case_by_record_type({"steps": value.cast("bigint")})).alias(
                "num_steps"
            ),
            F.sum(case_by_record_type({"distance": value})).alias("distance_km"),
            F.avg(case_by_record_type({"heartrate": value})).alias("avg_heartrate"),
            F.max(case_by_record_type({"heartrate": value})).alias("max_heartrate"),
        )
    )


def wear_gaps(payloads: DataFrame, max_minutes: int = 30) -> DataFrame:
    """Return gaps longer than `max_minutes` between a subject's heart rate samples, which indicate non-wear."""
    max_seconds = max_minutes * MINUTE
    wear_runs = runs(non_null_samples(["heartrate"]).second, max_seconds)
    wear_intervals = parse_samples(payloads, ["heartrate"]).unnest(wear_runs)
    subject_window = Window.partitionBy("subject_id").orderBy("record_date", "first")
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        wear_intervals.select(
            "subject_id",
            F.lag(_timestamp_on_record_date(F.col("last")))
            .over(subject_window)
            .alias("gap_start"),
            _timestamp_on_record_date(F.col("first")).alias("gap_end"),
        )
        .withColumn("gap_seconds", seconds_between(start, end))
        .withColumn("whole_days", F.greatest(F.datediff(end, start) - 1, F.lit(0)))
        .where(F.col("gap_seconds") > max_seconds)
    )


def _matching_intervals(
    samples: Column,
    sample_duration: Column,
    predicate: Callable[[Column, Column], Column],
) -> Column:
    """Return the (bout_start, bout_end) intervals of a day covered by samples that satisfy `predicate`."""

    def find_intervals(duration: Column) -> Column:
        start_seconds = F.filter(
            samples, lambda sample: predicate(sample.value, duration)
        ).second
        return F.transform(
            runs(start_seconds, duration),
            lambda run: struct_of(
                bout_start=_timestamp_on_record_date(run.first),
                bout_end=_timestamp_on_record_date(run.last + duration),
            ),
        )

    return bind_once(sample_duration, find_intervals)


def _merge_into_bouts(intervals: DataFrame, min_minutes: int) -> DataFrame:
    grouped_intervals = group_overlapping_spans(
        intervals, ["subject_id"], F.col("bout_start"), F.col("bout_end")
    )
    bouts = grouped_intervals.agg(
        F.min("bout_start").alias("bout_start"), F.max("bout_end").alias("bout_end")
    )
    return bouts.where(_bout_duration_seconds() >= min_minutes * MINUTE).drop("chain")


def _bout_duration_seconds() -> Column:
    return seconds_between(F.col("bout_start"), F.col("bout_end"))


def _timestamp_on_record_date(second_of_day: Column) -> Column:
    return add_seconds(F.col("record_date"), second_of_day)
