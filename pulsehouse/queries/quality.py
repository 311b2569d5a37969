"""Data quality reports for loads and landed payloads."""

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.analytics import loads
from pulsehouse.analytics.daily import reconcile_day_totals
from pulsehouse.analytics.schema_census import profile_payload_schemas
from pulsehouse.sources.inputs import LOAD_RUNS, PAYLOADS, SUBJECTS


def load_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's load date and whether its date and access token permit the load."""
    runs, subjects, payloads = (
        source.load(spark, data_dir) for source in (LOAD_RUNS, SUBJECTS, PAYLOADS)
    )
    return loads.plan_runs(runs, subjects, payloads)


def fact_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark and its lag per subject and fact."""
    return loads.compute_fact_watermarks(
        PAYLOADS.load(spark, data_dir), SUBJECTS.load(spark, data_dir)
    )


def payload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, rejected payloads, error responses and invalid samples per subject and record type."""
    return loads.quality_report(PAYLOADS.load(spark, data_dir))


def payload_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and value type in the payload bodies, including when each was seen."""
    return profile_payload_schemas(PAYLOADS.load(spark, data_dir))


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing dates that still need a manual load."""
    return loads.find_missing_days(PAYLOADS.load(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving hourly rows in each load that the high-water mark filters out."""
    return loads.count_late_rows(PAYLOADS.load(spark, data_dir))


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours added, removed or changed by each reload of a day."""
    return loads.reload_changes(PAYLOADS.load(spark, data_dir))


def most_reloaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavily reloaded subject-days that skew the landing layer."""
    return loads.find_skewed_days(PAYLOADS.load(spark, data_dir))


def daily_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile device-reported daily totals with the sums of the intraday samples."""
    return reconcile_day_totals(PAYLOADS.load(spark, data_dir))
