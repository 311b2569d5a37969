"""Join morning mood to the previous night's sleep and previous day's activity, and analyse their correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.analytics.daily import extract_payload_measures
from pulsehouse.functions.arrays import struct_of
from pulsehouse.functions.clock import (
    DAY,
    add_seconds,
    zone_or_default,
    minutes_between,
    to_wall_clock,
)
from pulsehouse.functions.numeric import pearson
from pulsehouse.operators.joins import complete_grid, lookup_join, union_all
from pulsehouse.operators.regression import correlation, compute_pooled_scatter_matrices
from pulsehouse.settings import SLEEP
from pulsehouse.staging.questionnaire import get_current_responses, daily_responses
from pulsehouse.staging.sleep import get_current_logs

MORNING_KEY = ("subject_id", "recorded_date")
OUTCOMES = ("motivated_level", "happiness_level", "tiredness_level")
MIN_HAPPY_LEVEL = 4
MAX_SAD_LEVEL = 2

# Maps each wearable factor to its source daily measure.
WEARABLE_FACTORS = {
    "minutes_asleep": "minutes_asleep",
    "efficiency": "efficiency",
    "bedtime_minutes": "bedtime_minutes",
    "steps_yday": "num_steps",
    "sedentary_yday": "minutes_sedentary",
    "heartrate_yday": "avg_heartrate",
}
CONTRASTED_FACTORS = (*WEARABLE_FACTORS, "minutes_exercises_yday", "breakfast_yday")
LAGGED_FACTORS = ("total_minutes_asleep", "num_steps")

_EPSILON = 1e-9


def morning_factors(
    listings: DataFrame,
    payloads: DataFrame,
    factors: Sequence[str] = tuple(WEARABLE_FACTORS),
) -> DataFrame:
    """Return one row per answered morning with its answers, mood, prior night's main sleep and prior day's activity."""
    day = F.col("record_date")
    morning_date = F.when(F.col("record_type") == SLEEP, day).otherwise(
        F.date_add(day, 1)
    )
    wearable_factors = (
        extract_payload_measures(payloads, [WEARABLE_FACTORS[name] for name in factors])
        .groupBy("subject_id", morning_date.alias("recorded_date"))
        .agg(*[F.max(WEARABLE_FACTORS[name]).alias(name) for name in factors])
    )
    level = F.col("happiness_level")
    mood = (
        F.when(level >= MIN_HAPPY_LEVEL, "happy")
        .when(level <= MAX_SAD_LEVEL, "sad")
        .when(level.isNotNull(), "neutral")
    )
    return (
        daily_responses(listings)
        .withColumn("mood", mood)
        .join(wearable_factors, list(MORNING_KEY), "left")
    )


def unpivot_columns(
    columns: Sequence[str], name_column: str, value_column: str
) -> Column:
    """Return a generator expression that unpivots `columns` into (name, value) rows, casting values to double."""
    structs = [
        struct_of(
            **{name_column: F.lit(name), value_column: F.col(name).cast("double")}
        )
        for name in columns
    ]
    return F.inline(F.array(*structs))


def contrast_moods(
    mornings: DataFrame, factors: Sequence[str] = CONTRASTED_FACTORS
) -> DataFrame:
    """Compute each factor's mean on happy and sad mornings, and the standardised mean difference."""
    happy, sad = (
        F.when(F.col("mood") == mood, F.col("value")) for mood in ("happy", "sad")
    )
    has_variance = (F.min(happy) < F.max(happy)) | (F.min(sad) < F.max(sad))
    effect_size = F.try_divide(
        F.avg(happy) - F.avg(sad), F.sqrt((F.var_samp(happy) + F.var_samp(sad)) / 2)
    )
    contrasts = (
        mornings.select("mood", unpivot_columns(factors, "factor", "value"))
        .groupBy("factor")
        .agg(
            F.count(happy).alias("happy_n"),
            F.count(sad).alias("sad_n"),
            F.avg(happy).alias("happy_mean"),
            F.avg(sad).alias("sad_mean"),
            F.when(has_variance, effect_size).alias("effect_size"),
        )
    )
    return complete_grid(contrasts, factor=factors).fillna(0, ["happy_n", "sad_n"])


def correlate_moods(mornings: DataFrame, min_mornings: int = 5) -> DataFrame:
    """Compute per-subject Pearson and Spearman correlations between each rating and each wearable factor."""
    group_keys = ["subject_id", "outcome", "factor"]
    pairs = (
        mornings.select("*", unpivot_columns(OUTCOMES, "outcome", "rating"))
        .select(
            "subject_id",
            "outcome",
            "rating",
            unpivot_columns(list(WEARABLE_FACTORS), "factor", "value"),
        )
        .dropna()
    )

    def average_rank(column: str) -> Column:
        rank_window = Window.partitionBy(*group_keys).orderBy(column)
        return (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2

    def compute_correlation(x: str, y: str) -> Column:
        coefficient = pearson(F.col(x), F.col(y))
        return F.when(F.abs(coefficient) < _EPSILON, 0.0).otherwise(coefficient)

    return (
        pairs.withColumns(
            {"rating_rank": average_rank("rating"), "value_rank": average_rank("value")}
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("mornings"),
            compute_correlation("rating", "value").alias("pearson"),
            compute_correlation("rating_rank", "value_rank").alias("spearman"),
        )
        .where(F.col("mornings") >= min_mornings)
    )


def compute_lagged_correlations(
    listings: DataFrame, payloads: DataFrame, max_lag: int = 7
) -> DataFrame:
    """Compute the within-subject correlation of happiness with sleep and steps at lags of 0 to `max_lag` days."""
    lags = list(range(max_lag + 1))
    ratings = (
        daily_responses(listings)
        .select(
            *MORNING_KEY, "happiness_level", F.explode(F.lit(lags)).alias("lag_days")
        )
        .withColumn("record_date", F.date_sub("recorded_date", F.col("lag_days")))
    )
    daily_measures = extract_payload_measures(payloads, LAGGED_FACTORS)
    factor_values = daily_measures.select(
        "subject_id", "record_date", unpivot_columns(LAGGED_FACTORS, "factor", "value")
    ).dropna()
    pairs = ratings.join(factor_values, ["subject_id", "record_date"])
    pooled = compute_pooled_scatter_matrices(
        pairs, ["factor", "lag_days"], "subject_id", ["happiness_level", "value"]
    ).select(
        "factor",
        "lag_days",
        F.col("rows").alias("pairs"),
        F.col("groups").alias("subject_count"),
        correlation("happiness_level", "value").alias("correlation"),
    )
    return complete_grid(pooled, factor=LAGGED_FACTORS, lag_days=lags).fillna(
        0, ["pairs", "subject_count"]
    )


def join_last_sleep_before_response(
    listings: DataFrame, payloads: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Join each response to the last sleep or nap that ended in the prior 24 hours, in the subject's time zone.

    This as-of join unions responses and logs and sorts them within each subject and date. Each log is
    replicated to its end date and the next day, the only dates on which it can match a response.
    """
    event_time = F.col("local_time")
    log = F.col("log")
    responses = lookup_join(
        get_current_responses(listings),
        subjects.select("subject_id", "time_zone"),
        ["subject_id"],
    )
    local_time = to_wall_clock(
        F.col("submitted_at"), zone_or_default(F.col("time_zone"))
    ).alias("local_time")
    responses = responses.select(
        "subject_id", "response_pos", "tiredness_level", local_time
    )
    sleep_end_events = (
        get_current_logs(payloads)
        .dropna(subset="end_time")
        .select(
            "subject_id",
            F.col("end_time").alias("local_time"),
            F.struct(
                "end_time", "record_date", "log_pos", "log_id", "minutes_asleep"
            ).alias("log"),
        )
        .withColumn(
            "day",
            F.explode(
                F.array(event_time.cast("date"), F.date_add(event_time.cast("date"), 1))
            ),
        )
    )
    events = union_all(
        [responses.withColumn("day", event_time.cast("date")), sleep_end_events]
    )
    latest_log = F.max(log).over(
        Window.partitionBy("subject_id", "day").orderBy(event_time)
    )
    return (
        events.withColumn("log", latest_log)
        .where(F.col("response_pos").isNotNull())
        .withColumn("log", F.when(log.end_time >= add_seconds(event_time, -DAY), log))
        .select(
            *responses.columns,
            "log.log_id",
            log.end_time.alias("sleep_end"),
            "log.minutes_asleep",
            minutes_between(log.end_time, event_time).alias("minutes_since_waking"),
        )
    )
