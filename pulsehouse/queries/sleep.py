"""Reports and models for sleep."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.analytics import nights
from pulsehouse.models.sleep_chain import compute_steady_state
from pulsehouse.models.sleep_detection import detect_sleep, build_labelled_hours
from pulsehouse.sources.inputs import PAYLOADS


def sleep_level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each night's reconstructed timeline with the device-reported minutes and counts per sleep level."""
    return nights.reconcile_sleep_levels(PAYLOADS.load(spark, data_dir))


def sleep_lost_wakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the short wakes dropped from the timeline because no single stage contains them."""
    return nights.find_unmatched_short_wakes(PAYLOADS.load(spark, data_dir))


def sleep_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sleep onset, time asleep, awakenings, deep sleep share and REM latency per night."""
    return nights.sleep_architecture(PAYLOADS.load(spark, data_dir))


def sleep_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's transitions between consecutive sleep stages."""
    return nights.compute_stage_transitions(PAYLOADS.load(spark, data_dir))


def sleep_stage_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steady-state distribution of stage visits from each subject's transitions."""
    return compute_steady_state(sleep_stage_transitions(spark, data_dir))


def sleep_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the regularity and weekend shift of each subject's sleep timing."""
    return nights.compute_sleep_regularity(PAYLOADS.load(spark, data_dir))


def heartrate_by_sleep_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heart rate per night and sleep level."""
    return nights.heartrate_by_level(PAYLOADS.load(spark, data_dir))


def activity_before_bed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join steps and heart rate in the three hours before bed with that night's sleep quality."""
    return nights.activity_before_bed(PAYLOADS.load(spark, data_dir))


def sleep_detection_model(
    spark: SparkSession, data_dir: str, split: date = date(2023, 3, 13)
) -> DataFrame:
    """Predict the probability of sleep for each hour from `split` onward, training on earlier steps and heart rate."""
    return detect_sleep(build_labelled_hours(PAYLOADS.load(spark, data_dir)), split)
