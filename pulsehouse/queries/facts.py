"""Queries for the fact tables and the typed staging rows they are built from."""

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.functions.clock import MINUTE
from pulsehouse.plans.export import export_hourly_activity, read_hourly_export
from pulsehouse.plans.wearable import replace_fact
from pulsehouse.queries.replay import create_scratch_warehouse
from pulsehouse.session import new_scratch_path
from pulsehouse.sources.inputs import PAYLOADS
from pulsehouse.staging import activity, facts, sleep
from pulsehouse.staging.views import (
    summarize_load_contributions,
    register_staging_views,
)


def steps_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return steps per subject, load and hour."""
    return _build_and_read_fact(spark, data_dir, facts.STEPS)


def calories_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calories and mean exertion per subject, load and hour."""
    return _build_and_read_fact(spark, data_dir, facts.CALORIES)


def distance_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance in metres per subject, load and hour."""
    return _build_and_read_fact(spark, data_dir, facts.DISTANCE)


def sedentary_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sedentary minutes per subject, load and hour."""
    return _build_and_read_fact(spark, data_dir, facts.SEDENTARY)


def heartrate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, maximum and minimum heart rate per subject, load and hour."""
    return _build_and_read_fact(spark, data_dir, facts.HEARTRATE)


def sleep_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes in the light, REM, deep and wake stages per subject, load and hour."""
    return _build_and_read_fact(spark, data_dir, facts.SLEEP_HOURS)


def sleep_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed summary of the first log in each sleep payload."""
    return _build_and_read_fact(spark, data_dir, facts.SLEEP_SUMMARY)


def intraday_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples of all five activity types in one typed table."""
    return activity.intraday_samples(PAYLOADS.load(spark, data_dir))


def activity_half_hourly(
    spark: SparkSession, data_dir: str, minutes: int = 30
) -> DataFrame:
    """Aggregate each activity into time buckets (30 minutes by default). The width must divide a day evenly."""
    return activity.compute_bucket_statistics(
        PAYLOADS.load(spark, data_dir), minutes * MINUTE
    )


def sleep_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each night's sleep stages, split around the short wakes they contain."""
    return sleep.timeline(PAYLOADS.load(spark, data_dir))


def sleep_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stages and short wakes of all sleep logs as typed intervals."""
    return sleep.extract_typed_intervals(PAYLOADS.load(spark, data_dir))


def sleep_stage_wake_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sleep stage to the short wakes it contains."""
    return sleep.pair_stages_with_wakes(PAYLOADS.load(spark, data_dir))


def sleep_hourly_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sleep minutes from the latest loads, including naps and splitting long stages exactly by hour."""
    return sleep.get_corrected_sleep_hours(PAYLOADS.load(spark, data_dir))


def sleep_logs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sleep logs from the latest loads, including naps."""
    return sleep.get_current_logs(PAYLOADS.load(spark, data_dir))


def staging_views_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight staging views and query them in SQL to summarize each load's contribution."""
    register_staging_views(PAYLOADS.load(spark, data_dir))
    return summarize_load_contributions(spark)


def hourly_dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all hourly activity measures in wide format to sorted CSV files and read them back."""
    export_dir = new_scratch_path(spark, "export")
    export_hourly_activity(PAYLOADS.load(spark, data_dir), export_dir)
    return read_hourly_export(spark, export_dir)


def _build_and_read_fact(
    spark: SparkSession, data_dir: str, fact: facts.Fact
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    replace_fact(fact.stage(PAYLOADS.load(spark, data_dir)), warehouse, fact)
    return warehouse.read_fact(fact)
