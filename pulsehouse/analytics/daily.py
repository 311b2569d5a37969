"""Daily measures of current payloads, and reports on each subject's daily time series.

After aggregation a subject has at most one row per date, regardless of polling frequency, so the number
of dates bounds the size of every per-subject window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import bind_once, struct_of
from pulsehouse.functions.clock import minutes_between
from pulsehouse.functions.leaves import parse_leaf
from pulsehouse.functions.numeric import exact_sum
from pulsehouse.operators.ordered import group_overlapping_spans
from pulsehouse.settings import ADDITIVE_TYPES, RECORD_TYPES, SLEEP
from pulsehouse.sources.payloads import DAY_KEY, parse_bodies
from pulsehouse.staging import activity, sleep

ACTIVITY_MEASURES = (
    "num_steps",
    "minutes_sedentary",
    "total_calories",
    "distance_in_meters",
    "avg_heartrate",
)
DAILY_MEASURES = (*ACTIVITY_MEASURES, "total_minutes_asleep")
BASELINE_MEASURES = ("num_steps", "avg_heartrate", "total_minutes_asleep")
STEP_GOAL = 10_000

# Daily measures of a parsed sleep payload. All but the first come from the main sleep log.
_SLEEP_MEASURES = {
    "total_minutes_asleep": lambda: F.when(
        F.size("logs") > 0, sleep.total_field("total_minutes_asleep")
    ),
    "minutes_asleep": lambda: sleep.log_field(sleep.main_log(), "minutes_asleep"),
    "efficiency": lambda: sleep.log_field(sleep.main_log(), "efficiency"),
    "bedtime_minutes": lambda: minutes_between(
        F.col("record_date"), sleep.log_field(sleep.main_log(), "sleep_start_time")
    ),
}


def extract_payload_measures(
    payloads: DataFrame, measures: Sequence[str], all_types: bool = False
) -> DataFrame:
    """Return one row per current payload with its daily measures. Measures of other record types are null.

    Reads the record types required by `measures` in a single scan. `all_types` adds rows for the remaining
    types, which are validated without parsing their samples.
    """
    activity_exprs = {
        name: activity.day_measure(name)
        for name in measures
        if name not in _SLEEP_MEASURES
    }
    sleep_exprs = {
        name: _SLEEP_MEASURES[name]() for name in measures if name in _SLEEP_MEASURES
    }
    activity_types = activity.get_record_types(list(activity_exprs))
    record_types = (
        RECORD_TYPES
        if all_types
        else activity_types + ((SLEEP,) if sleep_exprs else ())
    )
    return parse_bodies(payloads, record_types, in_depth=activity_types).digest(
        struct_of(**activity_exprs, **sleep_exprs)
    )


def daily_activity(
    payloads: DataFrame, measures: Sequence[str] = DAILY_MEASURES
) -> DataFrame:
    """Return one row of measures per subject and date that has a current payload of any type."""
    measure_aggs = [F.max(name).alias(name) for name in measures]
    return (
        extract_payload_measures(payloads, measures, all_types=True)
        .groupBy("subject_id", "record_date")
        .agg(*measure_aggs)
    )


def compute_daily_steps(payloads: DataFrame) -> DataFrame:
    """Return `num_steps` per subject and date, excluding nulls."""
    subject_days = extract_payload_measures(payloads, ["num_steps"])
    return subject_days.where(F.col("num_steps").isNotNull()).select(
        "subject_id", "record_date", "num_steps"
    )


def sample_totals(**extra_fields: Column) -> Column:
    """Return a struct with the count, exact sum and latest time of a parsed additive payload's non-null samples.

    `extra_fields` are appended here because `withField` would re-read all samples for each existing field.
    """
    return bind_once(
        activity.non_null_samples(ADDITIVE_TYPES),
        lambda samples: struct_of(
            samples=F.size(samples).cast("bigint"),
            total=exact_sum(samples.value).cast(activity.EXACT_TOTAL_TYPE),
            last_sample_time=activity.sample_time(F.array_max(samples.second)),
            **extra_fields,
        ),
    )


def reconcile_day_totals(payloads: DataFrame) -> DataFrame:
    """Reconcile the device's daily total with the sum of its samples, with a tolerance of 1% of the device total."""
    totals_struct = sample_totals(
        device_total=parse_leaf(F.col("header.value"), activity.EXACT)
    )
    daily_totals = activity.parse_samples(payloads, ADDITIVE_TYPES).digest(
        totals_struct
    )
    # Keep precision below 38 so the subtraction and multiplication both retain all 18 decimal places.
    difference = F.col("device_total") - F.col("total").cast("decimal(33,18)")
    return daily_totals.select(
        *DAY_KEY,
        "device_total",
        "samples",
        F.col("total").alias("sample_total"),
        difference.cast(activity.EXACT_TOTAL_TYPE).alias("difference"),
        (F.abs(difference) * 100 <= F.abs("device_total")).alias("agrees"),
    )


def compute_rolling_baselines(
    subject_days: DataFrame, measures: Sequence[str] = BASELINE_MEASURES
) -> DataFrame:
    """Return each `daily_activity` value with its 7-day mean and prior 28-day baseline, skipping missing days."""
    wide_df = subject_days.withColumns(
        {name: F.col(name).cast("double") for name in measures}
    )
    long_df = wide_df.unpivot(
        ["subject_id", "record_date"], list(measures), "measure", "value"
    ).dropna(subset="value")
    measure_window = Window.partitionBy("subject_id", "measure").orderBy(
        F.unix_date("record_date")
    )
    week_window = measure_window.rangeBetween(-6, 0)
    baseline_window = measure_window.rangeBetween(-28, -1)
    return long_df.withColumns(
        {
            "mean_7d": F.avg("value").over(week_window),
            "baseline_days": F.count("value").over(baseline_window),
            "baseline_mean": F.avg("value").over(baseline_window),
            "baseline_sd": F.stddev_samp("value").over(baseline_window),
        }
    )


def find_goal_streaks(daily_steps: DataFrame, goal: int = STEP_GOAL) -> DataFrame:
    """Find streaks of consecutive dates from `compute_daily_steps` that meet `goal`, flagging each subject's longest."""
    day = F.col("record_date")
    streaks = group_overlapping_spans(
        daily_steps.where(F.col("num_steps") >= goal),
        ["subject_id"],
        day,
        F.date_add(day, 1),
    ).agg(
        F.min(day).alias("streak_start"),
        F.max(day).alias("streak_end"),
        F.count("*").cast("int").alias("streak_days"),
        F.sum("num_steps").alias("total_steps"),
    )
    longest_first_window = Window.partitionBy("subject_id").orderBy(
        F.desc("streak_days"), "streak_start"
    )
    return streaks.drop("chain").withColumn(
        "is_longest", F.row_number().over(longest_first_window) == 1
    )
