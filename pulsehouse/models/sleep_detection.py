"""Detect sleeping hours from time of day, steps and heart rate, for nights on which the device logs no sleep."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import struct_of
from pulsehouse.functions.clock import HOUR, seconds_between
from pulsehouse.functions.numeric import clip, logit
from pulsehouse.models.logistic import fit_predict_probability, add_target_encoding
from pulsehouse.session import materialize
from pulsehouse.staging import sleep
from pulsehouse.staging.activity import current_hours

MIN_ASLEEP_MINUTES = 30


def build_labelled_hours(payloads: DataFrame) -> DataFrame:
    """Return hours that have a heart rate, with steps and `asleep` (null unless the date's main sleep has stages)."""
    night_summary = struct_of(
        staged=F.array_contains(sleep.stages(sleep.Logs.MAIN).level, "light"),
        hours=sleep.aggregate_level_minutes(
            sleep.level_seconds(sleep.Logs.ALL, sleep.Split.EXACT)
        ),
    )
    nights = materialize(sleep.parse_sleep(payloads).digest(night_summary))
    hourly_sleep = (
        nights.select("subject_id", F.inline("hours"))
        .groupBy("subject_id", "recorded_time")
        .agg(
            F.round(F.sum(F.col("light") + F.col("rem") + F.col("deep")), 6).alias(
                "minutes"
            )
        )
    )
    return (
        current_hours(payloads, ["num_steps", "avg_heartrate"])
        .dropna(subset="avg_heartrate")
        .join(hourly_sleep, ["subject_id", "recorded_time"], "left")
        .join(
            nights.select("subject_id", "record_date", "staged"),
            ["subject_id", "record_date"],
            "left",
        )
        .withColumn(
            "asleep",
            F.when(F.col("staged"), F.zeroifnull("minutes") >= MIN_ASLEEP_MINUTES),
        )
        .select(
            "subject_id",
            "recorded_time",
            "num_steps",
            F.col("avg_heartrate").cast("double"),
            "asleep",
        )
    )


def detect_sleep(hours: DataFrame, split_date: date) -> DataFrame:
    """Train on `build_labelled_hours` rows ending by the start of `split_date`; predict `p_asleep` for later hours."""
    is_training = F.col("recorded_time") <= F.lit(split_date).cast("timestamp_ntz")
    df = materialize(
        _add_features(hours, is_training).withColumns(
            {
                "label": F.when(is_training, F.col("asleep").cast("double")),
                "clock_hour": F.hour("recorded_time"),
            }
        )
    )
    df = add_target_encoding(
        df, ["clock_hour"], "common_share", F.lit(0.5), prior_weight=1
    )
    df = add_target_encoding(
        df,
        ["subject_id", "clock_hour"],
        "own_share",
        F.col("common_share"),
        prior_weight=3,
    )
    df = materialize(
        df.withColumn("features", F.array_append("signals", logit(F.col("own_share"))))
    )
    return df.where(~is_training).select(
        "subject_id",
        "recorded_time",
        "asleep",
        fit_predict_probability(df).alias("p_asleep"),
    )


def _add_features(hours: DataFrame, is_training: Column) -> DataFrame:
    """Add steps and heart rate (centred on the subject's training median) for the current and adjacent hours."""
    median_pulse = F.median(F.when(is_training, F.col("avg_heartrate"))).over(
        Window.partitionBy("subject_id")
    )
    scaled = hours.withColumns(
        {
            "pulse": clip((F.col("avg_heartrate") - median_pulse) / 10, -3, 1),
            "movement": F.log1p(clip(F.col("num_steps"), 0, 1000)) / 3,
        }
    )

    def get_adjacent_value(name: str, offset: int) -> Column:
        """Return the value `offset` hours away, else the current one. Never crosses the split, to prevent leakage."""
        window = Window.partitionBy("subject_id", is_training).orderBy("recorded_time")
        gap = seconds_between(
            F.col("recorded_time"), F.lead("recorded_time", offset).over(window)
        )
        return F.coalesce(
            F.when(gap == offset * HOUR, F.lead(name, offset).over(window)), F.col(name)
        )

    signals = []
    for name in ("pulse", "movement"):
        signals += [
            F.isnull(name).cast("double"),
            *map(
                F.zeroifnull,
                (
                    F.col(name),
                    get_adjacent_value(name, -1),
                    get_adjacent_value(name, 1),
                ),
            ),
        ]
    return scaled.select(
        "subject_id", "recorded_time", "asleep", F.array(*signals).alias("signals")
    )
