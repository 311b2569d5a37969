"""Reports across all subjects in the study."""

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.analytics import cohorts, daily, hourly
from pulsehouse.analytics.active_subjects import (
    build_daily_sketches,
    estimate_rolling_active_subjects,
    get_sketch_table,
)
from pulsehouse.session import new_scratch_path
from pulsehouse.sources.inputs import LISTINGS, PAYLOADS, SUBJECTS


def cohort_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up steps and sleep by cohort and week, with subtotals."""
    daily_df = daily.daily_activity(
        PAYLOADS.load(spark, data_dir), ["num_steps", "total_minutes_asleep"]
    )
    return cohorts.build_cohort_rollup(daily_df, SUBJECTS.load(spark, data_dir))


def study_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrolled subjects still wearing the device and answering the questionnaire, by week since enrolment."""
    subjects, payloads, listings = (
        source.load(spark, data_dir) for source in (SUBJECTS, PAYLOADS, LISTINGS)
    )
    return cohorts.compute_adherence(subjects, payloads, listings)


def weekly_step_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three subjects by steps per cohort and week."""
    return cohorts.rank_weekly_leaders(
        daily.compute_daily_steps(PAYLOADS.load(spark, data_dir)),
        SUBJECTS.load(spark, data_dir),
    )


def steps_by_utc_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate steps across all subjects by UTC hour."""
    return hourly.aggregate_steps_by_utc_hour(
        PAYLOADS.load(spark, data_dir), SUBJECTS.load(spark, data_dir)
    )


def heartrate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate heart rate quantiles per cohort and hour of day."""
    return cohorts.compute_heartrate_quantiles(
        PAYLOADS.load(spark, data_dir), SUBJECTS.load(spark, data_dir)
    )


def active_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active subject counts from persisted daily sketches."""
    sketch_table = get_sketch_table(spark, new_scratch_path(spark, "sketches"))
    sketch_table.overwrite(build_daily_sketches(PAYLOADS.load(spark, data_dir)))
    return estimate_rolling_active_subjects(sketch_table.read())
