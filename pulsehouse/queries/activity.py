"""Reports and models for each subject's activity and heart rate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.analytics import bouts, daily, hourly
from pulsehouse.models import day_profiles
from pulsehouse.models.calories import fit_calorie_models
from pulsehouse.models.change_points import segment_daily_steps
from pulsehouse.models.hidden_states import label_activity_states
from pulsehouse.models.step_forecast import forecast_steps
from pulsehouse.session import new_scratch_path
from pulsehouse.sources.inputs import PAYLOADS
from pulsehouse.staging.activity import current_hours


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return steps, calories, distance, sedentary time, heart rate and sleep per subject and day."""
    return daily.daily_activity(PAYLOADS.load(spark, data_dir))


def rolling_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily steps, heart rate and sleep with each subject's rolling baseline."""
    return daily.compute_rolling_baselines(
        daily.extract_payload_measures(
            PAYLOADS.load(spark, data_dir), daily.BASELINE_MEASURES
        )
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's typical step count for every hour of the week."""
    return hourly.build_hour_of_week_profile(PAYLOADS.load(spark, data_dir))


def step_goal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subject's streaks of consecutive days that meet the step goal."""
    return daily.find_goal_streaks(
        daily.compute_daily_steps(PAYLOADS.load(spark, data_dir))
    )


def sedentary_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect continuous sedentary periods of at least one hour."""
    return bouts.sedentary_bouts(PAYLOADS.load(spark, data_dir))


def workout_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect brisk walks and runs, with their distance and heart rate."""
    return bouts.workout_bouts(PAYLOADS.load(spark, data_dir))


def wear_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when the device was not worn."""
    return bouts.wear_gaps(PAYLOADS.load(spark, data_dir))


def heartrate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose mean heart rate is an outlier for the subject at that time of day."""
    return hourly.heartrate_anomalies(PAYLOADS.load(spark, data_dir))


def step_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each subject's daily step history at change points (sustained level shifts)."""
    return segment_daily_steps(
        daily.compute_daily_steps(PAYLOADS.load(spark, data_dir))
    )


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's five approximate nearest neighbours by step profile among other subjects' days."""
    return day_profiles.similar_days(
        day_profiles.day_profiles(PAYLOADS.load(spark, data_dir))
    )


def day_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all days into four activity patterns and persist the centroids."""
    centroid_table = day_profiles.get_centroid_table(
        spark, new_scratch_path(spark, "clusters")
    )
    return day_profiles.cluster_days(
        day_profiles.day_profiles(PAYLOADS.load(spark, data_dir)), centroid_table
    )


def subject_calorie_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per subject that predicts hourly calories from steps and heart rate."""
    return fit_calorie_models(PAYLOADS.load(spark, data_dir))


def hourly_steps_forecast(
    spark: SparkSession, data_dir: str, split: date = date(2023, 3, 20)
) -> DataFrame:
    """Return each subject's forecast and actual hourly steps for the week starting on `split`."""
    return forecast_steps(
        current_hours(PAYLOADS.load(spark, data_dir), ["num_steps"]), split
    )


def activity_hidden_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each step and heart rate sample as rest, light movement or exercise."""
    return label_activity_states(PAYLOADS.load(spark, data_dir))
