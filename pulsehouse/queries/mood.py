"""Reports and models for the factors that affect morning mood."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.analytics import mornings
from pulsehouse.models.happy_mornings import predict_happy_mornings
from pulsehouse.models.levers import rank_levers
from pulsehouse.models.mood_effects import regress_moods, fit_subject_and_date_effects
from pulsehouse.models.surroundings import regress_moods_on_surroundings
from pulsehouse.sources.inputs import (
    APP_SESSIONS,
    LISTINGS,
    PAYLOADS,
    SUBJECTS,
    WEATHER,
)
from pulsehouse.staging.questionnaire import daily_responses


def morning_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each morning's mood with the previous night's sleep and the previous day's activity and habits."""
    return mornings.morning_factors(
        LISTINGS.load(spark, data_dir), PAYLOADS.load(spark, data_dir)
    )


def happy_sad_morning_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each factor between happy and sad mornings."""
    return mornings.contrast_moods(morning_factors(spark, data_dir))


def mood_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each subject's motivation, happiness and tiredness with their sleep and activity."""
    return mornings.correlate_moods(morning_factors(spark, data_dir))


def mood_lagged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of sleep and steps with happiness at successive daily lags."""
    return mornings.compute_lagged_correlations(
        LISTINGS.load(spark, data_dir), PAYLOADS.load(spark, data_dir)
    )


def last_sleep_before_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each response to the most recent sleep that ended before it (as-of join)."""
    return mornings.join_last_sleep_before_response(
        LISTINGS.load(spark, data_dir),
        PAYLOADS.load(spark, data_dir),
        SUBJECTS.load(spark, data_dir),
    )


def mood_subject_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose mood ratings into date effects shared by all subjects and per-subject rating bias."""
    return fit_subject_and_date_effects(daily_responses(LISTINGS.load(spark, data_dir)))


def mood_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-subject effects of sleep, steps, bedtime and breakfast on mood ratings."""
    return regress_moods(_mornings_with_sleep_and_steps(spark, data_dir))


def happy_morning_classifier(
    spark: SparkSession, data_dir: str, split: date = date(2023, 3, 13)
) -> DataFrame:
    """Predict the probability of a happy morning from `split` onward, training on earlier mornings."""
    return predict_happy_mornings(morning_factors(spark, data_dir), split)


def happy_morning_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sleep and habit changes by their expected increase in happy mornings for each subject."""
    return rank_levers(_mornings_with_sleep_and_steps(spark, data_dir))


def mood_weather_screen_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate within-subject mood effects of weather and previous-day app usage, controlling for sleep and steps."""
    context_dfs = (
        source.load(spark, data_dir) for source in (SUBJECTS, WEATHER, APP_SESSIONS)
    )
    return regress_moods_on_surroundings(
        _mornings_with_sleep_and_steps(spark, data_dir), *context_dfs
    )


def _mornings_with_sleep_and_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    factors = ["minutes_asleep", "bedtime_minutes", "steps_yday"]
    return mornings.morning_factors(
        LISTINGS.load(spark, data_dir), PAYLOADS.load(spark, data_dir), factors
    )
