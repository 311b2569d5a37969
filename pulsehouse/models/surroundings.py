"""Regress the morning ratings on local weather and social media use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsehouse.analytics.mornings import MORNING_KEY, OUTCOMES, unpivot_columns
from pulsehouse.functions.clock import zone_or_default, hour_start
from pulsehouse.operators.joins import lookup_join
from pulsehouse.operators.regression import fit_fixed_effects
from pulsehouse.plans.screen_time import aggregate_hourly_screen_time
from pulsehouse.plans.weather import PLAUSIBLE_RANGES, get_latest_readings

FACTORS = (
    "temperature_c",
    "rain_mm",
    "cloud_share",
    "screen_minutes_yday",
    "late_screen_minutes_yday",
)
CONTROLS = ("minutes_asleep", "steps_yday")

MORNING_HOURS = (6, 9)
LATE_START_HOUR = 21


def aggregate_morning_weather(reports: DataFrame) -> DataFrame:
    """Average each weather metric by hour, then over the morning hours of each time zone and date."""
    readings = get_latest_readings(reports).where(F.col("hour").between(*MORNING_HOURS))
    mean_columns = [F.avg(name).alias(name) for name in PLAUSIBLE_RANGES]
    hourly_means = readings.groupBy("time_zone", "local_date", "hour").agg(
        *mean_columns
    )
    return hourly_means.groupBy(
        "time_zone", F.col("local_date").alias("recorded_date")
    ).agg(*mean_columns)


def screen_time(sessions: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return total and late-evening minutes of app use on the day before each morning."""
    start_time = hour_start(F.col("recorded_time"))
    minutes = F.col("screen_minutes")
    grouped_by_morning = aggregate_hourly_screen_time(sessions, subjects).groupBy(
        "subject_id", F.date_add(start_time.cast("date"), 1).alias("recorded_date")
    )
    return grouped_by_morning.agg(
        F.sum(minutes).alias("screen_minutes_yday"),
        F.sum(
            F.when(F.hour(start_time) >= LATE_START_HOUR, minutes).otherwise(0)
        ).alias("late_screen_minutes_yday"),
    )


def regress_moods_on_surroundings(
    mornings: DataFrame,
    subjects: DataFrame,
    observations: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Estimate the within-subject effect per unit of each of `FACTORS` on each rating, controlling for sleep and steps.

    Days without sessions count as zero screen time. Mornings with missing weather or controls are excluded.
    """
    mornings_with_zone = lookup_join(
        mornings, subjects.select("subject_id", "time_zone"), ["subject_id"]
    )
    mornings_with_zone = mornings_with_zone.withColumn(
        "time_zone", zone_or_default(F.col("time_zone"))
    )
    ratings = (
        lookup_join(
            mornings_with_zone,
            aggregate_morning_weather(observations),
            ["time_zone", "recorded_date"],
        )
        .join(screen_time(sessions, subjects), list(MORNING_KEY), "left")
        .fillna(0, ["screen_minutes_yday", "late_screen_minutes_yday"])
        .select(
            "subject_id",
            *CONTROLS,
            *FACTORS,
            unpivot_columns(OUTCOMES, "outcome", "rating")
        )
    )
    coefficients = fit_fixed_effects(
        ratings, ["outcome"], "subject_id", [*CONTROLS, *FACTORS], "rating"
    )
    return coefficients.where(F.col("factor").isin(*FACTORS)).select(
        "outcome",
        "factor",
        F.col("rows").alias("mornings"),
        F.col("groups").alias("subject_count"),
        "coefficient",
        "std_error",
    )
