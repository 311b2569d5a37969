"""Build the hourly fact table of social media and video usage from raw app sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import bind_once, struct_of
from pulsehouse.functions.clock import (
    DAY,
    MINUTE,
    bucket_end,
    zone_or_default,
    to_wall_clock,
)
from pulsehouse.operators.joins import salted_lookup_join
from pulsehouse.plans.warehouse import Warehouse
from pulsehouse.session import run_concurrently
from pulsehouse.settings import STUDY_ZONE

_MICROS_PER_SECOND = 1_000_000
# Time zone offsets and transitions align to quarter hours, so a UTC quarter hour lies within one wall-clock hour.
_QUARTER_HOUR_MICROS = 15 * MINUTE * _MICROS_PER_SECOND
_HOUR_KEY = ["subject_id", "recorded_time"]


def build_screen_time(
    sessions: DataFrame, subjects: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the screen time fact table and the quarantine table of invalid sessions."""
    rejected = (
        sessions.withColumn("reason", _rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )
    outputs = [
        (warehouse.refused_sessions, rejected),
        (warehouse.screen_time, aggregate_hourly_screen_time(sessions, subjects)),
    ]
    run_concurrently(
        warehouse.spark, lambda output: output[0].overwrite(output[1]), outputs
    )


def aggregate_hourly_screen_time(sessions: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute `screen_minutes`, `sessions` and `top_app` per subject and local hour, labelled by the hour's end.

    Only valid sessions count: those with a positive duration of at most one day. Overlapping time is counted
    once. An hour repeated by a DST change includes both occurrences. Top app ties go to the name that sorts first.
    """
    zones = subjects.select(
        "subject_id", zone_or_default(F.col("time_zone")).alias("zone")
    )
    sessions_with_zone = salted_lookup_join(
        sessions.where(_rejection_reason().isNull()).distinct(), zones, ["subject_id"]
    ).fillna(STUDY_ZONE, "zone")
    segments = sessions_with_zone.select(
        "subject_id", "app", F.inline(_split_into_quarter_hours())
    )
    # Before sorting, reduce segments with the same start (such as a quarter hour's continuing sessions) to the longest.
    segments = segments.groupBy(*_HOUR_KEY, "app", "start").agg(
        F.max("end").alias("end"), F.count_if("enters").alias("sessions")
    )

    def non_overlapping_duration(*partition_cols: str) -> Column:
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.greatest(
            F.col("end")
            - F.greatest(F.col("start"), F.max("end").over(preceding_rows)),
            F.lit(0),
        )

    durations = segments.withColumn(
        "of_all", non_overlapping_duration(*_HOUR_KEY)
    ).withColumn("of_app", non_overlapping_duration(*_HOUR_KEY, "app"))
    app_totals = durations.groupBy(*_HOUR_KEY, "app").agg(
        *[F.sum(name).alias(name) for name in ("of_all", "of_app", "sessions")]
    )
    return app_totals.groupBy(*_HOUR_KEY).agg(
        (F.sum("of_all") / (MINUTE * _MICROS_PER_SECOND)).alias("screen_minutes"),
        F.sum("sessions").alias("sessions"),
        F.min(
            F.when(F.col("app").isNotNull(), F.struct(-F.col("of_app"), "app"))
        ).app.alias("top_app"),
    )


def _rejection_reason() -> Column:
    duration = F.unix_micros("end_time") - F.unix_micros("start_time")
    return (
        F.when(duration.isNull(), "no_end")
        .when(duration <= 0, "no_length")
        .when(duration > DAY * _MICROS_PER_SECOND, "too_long")
    )


def _split_into_quarter_hours() -> Column:
    """Split a session into quarter-hour segments, in epoch microseconds. `enters` flags its first segment in each hour."""
    start = F.unix_micros("start_time")
    end = F.unix_micros("end_time")
    quarters = F.sequence(
        start - F.pmod(start, _QUARTER_HOUR_MICROS),
        end - 1,
        F.lit(_QUARTER_HOUR_MICROS),
    )
    hours = F.transform(
        quarters,
        lambda quarter: bucket_end(
            to_wall_clock(F.timestamp_micros(quarter), F.col("zone"))
        ),
    )

    def build_segments(hour_labels: Column) -> Column:
        return F.transform(
            quarters,
            lambda quarter, index: struct_of(
                recorded_time=hour_labels[index],
                start=F.greatest(start, quarter),
                end=F.least(end, quarter + _QUARTER_HOUR_MICROS),
                enters=F.array_position(hour_labels, hour_labels[index]) == index + 1,
            ),
        )

    return bind_once(hours, build_segments)
