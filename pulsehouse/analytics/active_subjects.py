"""Estimate active subjects over any date range from stored daily HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import struct_of
from pulsehouse.sources.tables import Table
from pulsehouse.staging.activity import parse_samples, non_null_samples

# 2**14 buckets: at most 16 KB per sketch, with a standard error below one percent.
_SKETCH_LG_CONFIG_K = 14


def get_sketch_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of daily sketches stored in `folder`."""
    return Table(
        spark,
        folder,
        "active_subject_sketches",
        "record_date date, sketch binary",
        sort_by=("record_date",),
    )


def build_daily_sketches(payloads: DataFrame) -> DataFrame:
    """Build one sketch per date of the subjects whose current payload records at least one step."""
    has_steps = F.exists(non_null_samples(["steps"]), lambda sample: sample.value > 0)
    subject_days = parse_samples(payloads, ["steps"]).digest(
        struct_of(active=has_steps)
    )
    return (
        subject_days.where("active")
        .groupBy("record_date")
        .agg(F.hll_sketch_agg("subject_id", _SKETCH_LG_CONFIG_K).alias("sketch"))
    )


def estimate_rolling_active_subjects(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct subjects over each trailing window in `window_days`, for every date with a sketch."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < num_days, F.col("sketch")))
        ).alias(f"active_{num_days}d")
        for num_days in window_days
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("record_date", age).alias("record_date"))
        .agg((F.min(age) == 0).alias("sketched"), *estimates)
        .where("sketched")
        .drop("sketched")
    )
