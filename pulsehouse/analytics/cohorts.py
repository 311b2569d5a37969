"""Study-wide reports by cohort, week and enrolment. Cohorts can be skewed: one may contain most subjects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.analytics.daily import extract_payload_measures
from pulsehouse.functions.arrays import struct_of
from pulsehouse.functions.clock import HOUR, week_start
from pulsehouse.operators.joins import lookup_join, union_all
from pulsehouse.operators.quantiles import median_from_counts
from pulsehouse.session import materialize
from pulsehouse.settings import NO_COHORT
from pulsehouse.staging.activity import pack_current_series, unpack_series
from pulsehouse.staging.questionnaire import get_current_responses

# Grouping columns for each grain of the rollup.
_DIMENSIONS = ("cohort", "week_start")
GRAINS = {
    "cohort_week": _DIMENSIONS,
    "cohort": ("cohort",),
    "week": ("week_start",),
    "all": (),
}
HEARTRATE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def with_cohort(df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add each subject's `cohort`, defaulting to `NO_COHORT`."""
    return lookup_join(
        df, subjects.select("subject_id", "cohort"), ["subject_id"]
    ).fillna(NO_COHORT, "cohort")


def build_cohort_rollup(subject_days: DataFrame, subjects: DataFrame) -> DataFrame:
    """Roll up steps and sleep from `daily_activity` by cohort and week, with subtotals and exact medians."""
    cohort_days = with_cohort(subject_days, subjects).withColumn(
        "week_start", week_start(F.col("record_date"))
    )
    grouping_sets = [
        struct_of(
            grain=F.lit(grain),
            **{
                name: F.when(F.lit(name in group_columns), F.col(name))
                for name in _DIMENSIONS
            }
        )
        for grain, group_columns in GRAINS.items()
    ]
    exploded = materialize(cohort_days).withColumn(
        "group", F.explode(F.array(*grouping_sets))
    )
    totals = exploded.groupBy("group").agg(
        F.count_distinct("subject_id").alias("subject_count"),
        F.count("*").alias("subject_days"),
        F.sum("num_steps").alias("total_steps"),
        F.avg("total_minutes_asleep").alias("mean_minutes_asleep"),
    )
    step_counts = (
        exploded.dropna(subset="num_steps").groupBy("group", "num_steps").count()
    )
    medians = median_from_counts(step_counts, ["group"], "num_steps", "count")
    return totals.join(medians, "group", "left").select(
        "group.*",
        "subject_count",
        "subject_days",
        "total_steps",
        F.col("median").alias("median_steps"),
        "mean_minutes_asleep",
    )


def rank_weekly_leaders(
    daily_steps: DataFrame, subjects: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Return the top subjects per cohort and week by steps from `compute_daily_steps`. Ties share a rank.

    Spark also applies the rank limit before the shuffle, so only each task's top rows are shuffled.
    """
    weekly_steps = daily_steps.groupBy(
        "subject_id", week_start(F.col("record_date")).alias("week_start")
    ).agg(
        F.sum("num_steps").alias("total_steps"), F.count("*").alias("days_with_steps")
    )
    rank = F.rank().over(
        Window.partitionBy("cohort", "week_start").orderBy(F.desc("total_steps"))
    )
    ranked = (
        with_cohort(weekly_steps, subjects)
        .withColumn("place", rank)
        .where(F.col("place") <= max_rank)
    )
    return ranked.select(
        "cohort", "week_start", "subject_id", "total_steps", "days_with_steps", "place"
    )


def compute_adherence(
    subjects: DataFrame, payloads: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count subjects who wear the device and answer the questionnaire, by enrolment week and weeks since enrolment."""
    enrolled = subjects.dropna(subset="enrolled_on").select(
        "subject_id",
        "enrolled_on",
        week_start(F.col("enrolled_on")).alias("enrol_week"),
    )
    wear_days = extract_payload_measures(payloads, ["avg_heartrate"]).dropna(
        subset="avg_heartrate"
    )
    responses = get_current_responses(listings)
    events = union_all(
        [
            wear_days.select(
                "subject_id",
                F.col("record_date").alias("day"),
                F.lit(True).alias("wears"),
            ),
            responses.select(
                "subject_id",
                F.col("recorded_date").alias("day"),
                F.lit(True).alias("answers"),
            ),
        ]
    )
    flag_aggs = [F.bool_or(name).alias(name) for name in ("wears", "answers")]
    week_number = (
        F.floor(F.datediff("day", "enrolled_on") / 7).cast("int").alias("week_number")
    )
    weekly_counts = (
        lookup_join(
            events.groupBy("subject_id", "day").agg(*flag_aggs),
            enrolled,
            ["subject_id"],
            "inner",
        )
        .where(F.col("day") >= F.col("enrolled_on"))
        .groupBy("subject_id", "enrol_week", week_number)
        .agg(
            *flag_aggs, F.bool_or(F.col("wears") & F.col("answers")).alias("does_both")
        )
        .groupBy("enrol_week", "week_number")
        .agg(
            F.count_if("wears").alias("wearing"),
            F.count_if("answers").alias("answering"),
            F.count_if("does_both").alias("complete"),
        )
    )
    enrolment_counts = enrolled.groupBy("enrol_week").agg(
        F.count("*").alias("enrolled")
    )
    complete_share = (F.col("complete") / F.col("enrolled")).alias("complete_share")
    return weekly_counts.join(enrolment_counts, "enrol_week").select(
        "enrol_week",
        "week_number",
        "enrolled",
        "wearing",
        "answering",
        "complete",
        complete_share,
    )


def compute_heartrate_quantiles(
    payloads: DataFrame, subjects: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Approximate heart rate quantiles per cohort and hour of day, using mergeable sketches of all samples."""
    samples = unpack_series(
        with_cohort(pack_current_series(payloads, ["heartrate"]), subjects)
    )
    estimates = F.percentile_approx(
        "value", list(HEARTRATE_QUANTILES.values()), round(1 / rank_error)
    )
    return samples.groupBy(
        "cohort", F.floor(F.col("second") / HOUR).cast("int").alias("hour_of_day")
    ).agg(
        F.count("*").alias("samples"),
        *[estimates[i].alias(name) for i, name in enumerate(HEARTRATE_QUANTILES)]
    )
