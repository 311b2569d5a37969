"""Forecast each subject's hourly steps for the coming week."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.clock import HOUR, add_seconds, hour_start, is_weekend
from pulsehouse.session import materialize

HOURS_PER_WEEK = 168

# Number of observed hours at which a subject's own mean has the same weight as the coarser estimate.
_CLOCK_HOUR_PRIOR_WEIGHT = 5
_DAY_TYPE_PRIOR_WEIGHT = 25

_SLOT_KEY = ["clock_hour", "weekend"]


def forecast_steps(
    hours: DataFrame, split_date: date, min_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return forecast and actual steps for the week starting on `split_date`, trained on the hours ending by then.

    The baseline is the population mean by hour of day and day type (weekday or weekend), scaled to the
    subject's activity level. It is adjusted towards the subject's own mean by hour, then by hour and day type,
    weighted by the amount of history. Subjects with fewer than `min_hours` of history get no forecast.
    """
    split_time = F.lit(split_date).cast("timestamp_ntz")
    observed = materialize(
        hours.dropna(subset="num_steps").select(
            "subject_id", "recorded_time", "num_steps"
        )
    )
    history = (
        _add_slot_columns(observed.where(F.col("recorded_time") <= split_time))
        .groupBy("subject_id", *_SLOT_KEY)
        .agg(
            F.sum(F.greatest("num_steps", F.lit(0))).alias("steps"),
            F.count("*").alias("hours"),
        )
    )
    population_means = history.groupBy(*_SLOT_KEY).agg(
        (F.sum("steps") / F.sum("hours")).alias("common")
    )
    eligible_subjects = (
        history.groupBy("subject_id")
        .agg(F.sum("hours").alias("hours"))
        .where(F.col("hours") >= min_hours)
    )
    subject_hour_grid = eligible_subjects.select(
        "subject_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("clock_hour")
    )

    subject_window = Window.partitionBy("subject_id")
    scale_factor = F.try_divide(
        F.sum("steps").over(subject_window),
        F.sum(F.col("common") * F.col("hours")).over(subject_window),
    )
    slot_estimates = (
        subject_hour_grid.withColumn("weekend", F.explode(F.lit([False, True])))
        .join(history, ["subject_id", *_SLOT_KEY], "left")
        .join(
            F.broadcast(population_means), _SLOT_KEY, "left"
        )  # At most 48 rows: 24 hours x 2 day types.
        .withColumn("estimate", F.zeroifnull(F.col("common") * scale_factor))
        .withColumn(
            "estimate", _refine_estimate(["clock_hour"], _CLOCK_HOUR_PRIOR_WEIGHT)
        )
        .withColumn("estimate", _refine_estimate(_SLOT_KEY, _DAY_TYPE_PRIOR_WEIGHT))
    )

    forecast_dates = F.transform(
        F.sequence(F.lit(0), F.lit(6)),
        lambda offset: F.date_add(F.lit(split_date), offset),
    )
    return (
        slot_estimates.withColumn(
            "day",
            F.explode(
                F.filter(
                    forecast_dates, lambda day: is_weekend(day) == F.col("weekend")
                )
            ),
        )
        .withColumn(
            "recorded_time", add_seconds(F.col("day"), (F.col("clock_hour") + 1) * HOUR)
        )
        .join(
            observed.where(F.col("recorded_time") > split_time),
            ["subject_id", "recorded_time"],
            "left",
        )
        .select(
            "subject_id",
            "recorded_time",
            F.col("num_steps").alias("actual_steps"),
            F.greatest(F.round("estimate", 6), F.lit(0.0)).alias("forecast_steps"),
        )
    )


def _add_slot_columns(hours: DataFrame) -> DataFrame:
    start_time = hour_start(F.col("recorded_time"))
    return hours.withColumns(
        {
            "clock_hour": F.hour(start_time),
            "weekend": is_weekend(start_time.cast("date")),
        }
    )


def _refine_estimate(keys: Sequence[str], prior_weight: int) -> Column:
    """Return `estimate` plus its mean residual per subject and `keys`, shrunk towards zero."""
    window = Window.partitionBy("subject_id", *keys)
    residual_sum = F.sum(F.col("steps") - F.col("estimate") * F.col("hours")).over(
        window
    )
    return F.col("estimate") + F.zeroifnull(
        residual_sum / (F.sum("hours").over(window) + prior_weight)
    )
