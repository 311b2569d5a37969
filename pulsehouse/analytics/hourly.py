"""Reports by hour of day and hour of week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.clock import (
    HOUR,
    add_seconds,
    zone_or_default,
    hour_start,
    to_epoch_seconds,
)
from pulsehouse.operators.joins import lookup_join
from pulsehouse.settings import STUDY_ZONE
from pulsehouse.staging.activity import (
    current_hours,
    pack_current_series,
    unpack_series,
)


def build_hour_of_week_profile(payloads: DataFrame) -> DataFrame:
    """Compute each subject's mean and median steps per hour of the week, keyed by the start of the hour."""
    start = hour_start(F.col("recorded_time"))
    return (
        current_hours(payloads, ["num_steps"])
        .dropna(subset="num_steps")
        .groupBy(
            "subject_id",
            (F.weekday("record_date") + 1).alias("iso_weekday"),
            F.hour(start).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("observed_hours"),
            F.avg("num_steps").alias("mean_steps"),
            F.median("num_steps").alias("median_steps"),
        )
    )


def heartrate_anomalies(
    payloads: DataFrame, threshold: int = 5, min_hours: int = 7
) -> DataFrame:
    """Return hours whose mean heart rate is more than `threshold` median absolute deviations from the baseline.

    The baseline is the subject's median for the same hour of day, so a window partition has one row per day.
    Scaling to integer hundredths keeps the medians and the comparison exact.
    """
    hour_window = Window.partitionBy("subject_id", "clock_hour")
    scaled_heartrate = F.col("hundredths")
    baseline = F.col("usual")
    mad = F.col("spread")
    scored = (
        current_hours(payloads, ["avg_heartrate"])
        .dropna(subset="avg_heartrate")
        .withColumn("clock_hour", F.hour("recorded_time"))
        .withColumn("hundredths", (F.col("avg_heartrate") * 100).cast("bigint"))
        .withColumns(
            {
                "usual": F.median(scaled_heartrate).over(hour_window),
                "hours": F.count("*").over(hour_window),
            }
        )
        .withColumn(
            "spread", F.median(F.abs(scaled_heartrate - baseline)).over(hour_window)
        )
    )
    is_anomaly = (
        (F.col("hours") >= min_hours)
        & (mad > 0)
        & (F.abs(scaled_heartrate - baseline) > threshold * mad)
    )
    return scored.where(is_anomaly).select(
        "subject_id",
        "recorded_time",
        "avg_heartrate",
        (baseline / 100).alias("usual_heartrate"),
        (mad / 100).alias("spread"),
        ((scaled_heartrate - baseline) / mad).alias("score"),
    )


def aggregate_steps_by_utc_hour(payloads: DataFrame, subjects: DataFrame) -> DataFrame:
    """Sum all subjects' steps per UTC hour, interpreting device times in each subject's home time zone."""
    time_zones = subjects.select(
        "subject_id", zone_or_default(F.col("time_zone")).alias("zone")
    )
    samples = unpack_series(
        lookup_join(
            pack_current_series(payloads, ["steps"]), time_zones, ["subject_id"]
        )
    )
    local_time = add_seconds(F.col("record_date"), F.col("second"))
    epoch_seconds = to_epoch_seconds(local_time, F.coalesce("zone", F.lit(STUDY_ZONE)))
    return samples.groupBy(
        F.timestamp_seconds((F.floor(epoch_seconds / HOUR) + 1) * HOUR).alias(
            "hour_end"
        )
    ).agg(
        F.sum(F.col("value").cast("bigint")).alias("num_steps"),
        F.count("*").alias("samples"),
        F.count_distinct("subject_id").alias("subject_count"),
    )
