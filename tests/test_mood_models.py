"""Test the morning mood models against dense linear algebra, held-out data and known synthetic effects."""

from datetime import date, datetime, time, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulsehouse.analytics.mornings import OUTCOMES
from pulsehouse.models.happy_mornings import predict_happy_mornings
from pulsehouse.models.levers import rank_levers
from pulsehouse.models.mood_effects import REGRESSION_FACTORS, regress_moods
from pulsehouse.models.surroundings import regress_moods_on_surroundings, screen_time
from pulsehouse.queries import sql
from pulsehouse.queries.catalog import QUERIES
from pulsehouse.sources.inputs import APP_SESSIONS, SUBJECTS, WEATHER
from tests.builders import (
    parse_day,
    make_source_df,
    collect_sorted_rows,
    parse_local_time,
)

SPLIT_DATE = parse_day("03-13")
TOKYO_TZ = timezone(timedelta(hours=9))


@pytest.fixture(scope="module")
def mornings(duck):
    return duck.sql(sql.build_statement("morning_factors")).to_arrow_table()


def test_regression_matches_ols_with_subject_dummies(spark, study, mornings):
    result = {
        (row.outcome, row.factor): row[2:]
        for row in QUERIES["mood_factor_regression"](spark, study).collect()
    }
    assert len(result) == 12
    for outcome in OUTCOMES:
        rows = mornings.to_pandas().dropna(subset=[outcome, *REGRESSION_FACTORS])
        design = np.column_stack(
            [rows[list(REGRESSION_FACTORS)], pd.get_dummies(rows.subject_id)]
        ).astype(float)
        coefficients, (rss,), *_ = np.linalg.lstsq(design, rows[outcome].astype(float))
        std_errors = np.sqrt(
            np.diag(np.linalg.inv(design.T @ design))
            * rss
            / (design.shape[0] - design.shape[1])
        )
        for i, factor in enumerate(REGRESSION_FACTORS):
            assert result[outcome, factor] == pytest.approx(
                (len(rows), coefficients[i], std_errors[i]), rel=1e-7
            )


def test_regression_returns_nulls_when_a_factor_is_constant(spark, mornings):
    constant_factor_df = spark.createDataFrame(mornings).withColumn(
        "breakfast_yday", F.lit(True)
    )
    assert (
        collect_sorted_rows(
            regress_moods(constant_factor_df), "coefficient", "std_error"
        )
        == [(None, None)] * 12
    )


def test_subject_and_day_effects_match_dense_ridge_solution(spark, odd_study, odd_duck):
    ratings = odd_duck.sql(sql.build_statement("daily_responses")).filter(
        "happiness_level IS NOT NULL"
    )
    ratings = ratings.order("subject_id, recorded_date").df()
    happiness = ratings.happiness_level.to_numpy(float)
    subject_dummies, date_dummies = (
        pd.get_dummies(ratings[name]).to_numpy(float)
        for name in ("subject_id", "recorded_date")
    )
    design = np.column_stack([subject_dummies, date_dummies])
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (happiness - happiness.mean()),
    )
    subject_effects = subject_dummies @ effects[: subject_dummies.shape[1]]
    day_effects = date_dummies @ effects[subject_dummies.shape[1] :]
    result = [
        row[3:]
        for row in collect_sorted_rows(
            QUERIES["mood_subject_day_effects"](spark, odd_study)
        )
    ]
    assert np.allclose(
        result,
        happiness.mean()
        + np.column_stack(
            [subject_effects, day_effects, subject_effects + day_effects]
        ),
        rtol=0,
        atol=1e-10,
    )


def test_classifier_beats_base_rate_without_label_leakage(spark, study, mornings):
    predictions = collect_sorted_rows(QUERIES["happy_morning_classifier"](spark, study))
    labeled = mornings.to_pandas().dropna(subset="happiness_level")
    base_rate = (
        labeled[labeled.recorded_date < SPLIT_DATE].happiness_level >= 4
    ).mean()
    labels, probabilities = np.array([row[2:] for row in predictions], dtype=float).T
    assert len(predictions) == (labeled.recorded_date >= SPLIT_DATE).sum()
    assert ((probabilities - labels) ** 2).mean() <= 0.95 * (
        (base_rate - labels) ** 2
    ).mean()

    is_holdout = F.col("recorded_date") >= SPLIT_DATE
    flipped_ratings = {
        name: F.when(is_holdout, 6 - F.col(name)).otherwise(F.col(name))
        for name in OUTCOMES
    }
    rescored_df = predict_happy_mornings(
        spark.createDataFrame(mornings).withColumns(flipped_ratings).repartition(3),
        SPLIT_DATE,
    )
    assert [row[-1] for row in collect_sorted_rows(rescored_df)] == pytest.approx(
        probabilities.tolist(), abs=1e-9
    )


def test_classifier_predicts_one_half_without_training_rows(spark, mornings):
    predictions_df = predict_happy_mornings(
        spark.createDataFrame(mornings), date(2000, 1, 1)
    )
    assert set(collect_sorted_rows(predictions_df, "p_happy")) == {(0.5,)}


def make_random_mornings(rng, subjects, days):
    """Generate one synthetic morning per subject and day, with factors that carry no signal."""
    dates = [date(2022, 1, 1) + timedelta(days=i) for i in range(days)]
    keys = pd.MultiIndex.from_product(
        [range(subjects), dates], names=["subject_id", "recorded_date"]
    )
    mornings = keys.to_frame(index=False)
    size = len(mornings)
    return mornings.assign(
        minutes_asleep=rng.uniform(360, 480, size),
        bedtime_minutes=rng.uniform(-60, 60, size),
        steps_yday=rng.uniform(4000, 8000, size),
        minutes_exercises_yday=0,
        breakfast_yday=rng.random(size) < 0.5,
    )


def test_rank_levers_recovers_per_subject_effects_despite_confounding(spark):
    """Sleep helps even subject IDs and breakfast odd ones. Steps have no effect but are confounded by baseline mood and weekends."""
    rng = np.random.default_rng(8)
    mornings = make_random_mornings(rng, subjects=20, days=600)
    has_even_id = mornings.subject_id % 2 == 0
    has_high_baseline = mornings.subject_id < 10
    is_weekend = pd.to_datetime(mornings.recorded_date).dt.dayofweek >= 5
    treatment_effect = np.where(
        has_even_id,
        0.25 * (mornings.minutes_asleep - 360) / 60,
        0.5 * mornings.breakfast_yday,
    )
    p_happy = 0.05 + 0.2 * has_high_baseline + 0.2 * is_weekend + treatment_effect
    mornings["happiness_level"] = np.where(rng.random(len(mornings)) < p_happy, 5, 2)
    mornings["steps_yday"] += 5000 * has_high_baseline + 3000 * is_weekend
    levers = rank_levers(spark.createDataFrame(mornings)).toPandas()
    assert "exercise_30_minutes_more" not in set(levers.lever)
    assert levers[levers.lever == "walk_2000_steps_more"].effect.abs().max() < 0.05
    recommendations = levers[levers.recommended].sort_values("subject_id")
    assert (
        recommendations.lever.tolist() == ["sleep_an_hour_longer", "eat_breakfast"] * 10
    )
    assert recommendations.effect.tolist() == pytest.approx([0.25, 0.5] * 10, abs=0.12)


def make_tokyo_subjects_df(spark, subjects):
    return make_source_df(
        spark,
        SUBJECTS,
        [(subject, None, "Asia/Tokyo", None, None) for subject in subjects],
    )


def make_tokyo_sessions_df(spark, intervals):
    """Build an app sessions DataFrame from (subject, start, end) tuples in Tokyo local time."""
    rows = [
        (
            session_id,
            subject,
            "a",
            start.replace(tzinfo=TOKYO_TZ),
            end and end.replace(tzinfo=TOKYO_TZ),
        )
        for session_id, (subject, start, end) in enumerate(intervals)
    ]
    return make_source_df(spark, APP_SESSIONS, rows)


def test_screen_time_merges_overlaps_and_splits_at_midnight(spark):
    intervals = [
        ("03-01 20:30", "03-01 21:30"),
        ("03-01 21:00", "03-01 21:10"),
        ("03-01 23:50", "03-02 00:20"),
    ]
    invalid_sessions = [
        (1, parse_local_time("03-05 10:00"), parse_local_time("03-05 09:00")),
        (1, parse_local_time("03-05 09:00"), None),
    ]
    sessions_df = make_tokyo_sessions_df(
        spark,
        [
            (1, parse_local_time(start), parse_local_time(end))
            for start, end in intervals * 2
        ]
        + invalid_sessions,
    )
    screen_time_df = screen_time(sessions_df, make_tokyo_subjects_df(spark, [1]))
    assert collect_sorted_rows(screen_time_df) == [
        (1, parse_day("03-02"), 70, 40),
        (1, parse_day("03-03"), 20, 0),
    ]


def test_regression_recovers_known_weather_and_late_screen_time_effects(spark):
    rng = np.random.default_rng(9)
    mornings = make_random_mornings(rng, subjects=6, days=60)
    weather_by_date = {
        day: rng.random(3).tolist() for day in mornings.recorded_date.unique()
    }
    daytime_minutes, late_minutes = rng.integers(1, 120, (2, len(mornings))).tolist()
    rating = (
        mornings.subject_id
        + 2 * mornings.recorded_date.map(lambda day: weather_by_date[day][0])
        - 0.01 * np.array(late_minutes)
    )
    sessions = [
        (
            subject,
            start := datetime.combine(day - timedelta(1), time(hour)),
            start + timedelta(minutes=minutes),
        )
        for hour, durations in ((12, daytime_minutes), (21, late_minutes))
        for subject, day, minutes in zip(
            mornings.subject_id, mornings.recorded_date, durations
        )
    ]
    reports = [
        (
            1,
            "Asia/Tokyo",
            observed_at := datetime.combine(day, time(7), TOKYO_TZ),
            observed_at,
            *readings,
        )
        for day, readings in weather_by_date.items()
    ]
    coefficients_df = regress_moods_on_surroundings(
        spark.createDataFrame(mornings.assign(**dict.fromkeys(OUTCOMES, rating))),
        make_tokyo_subjects_df(spark, range(6)),
        make_source_df(spark, WEATHER, reports),
        make_tokyo_sessions_df(spark, sessions),
    )
    assert dict(
        collect_sorted_rows(
            coefficients_df.where("outcome = 'happiness_level'"),
            "factor",
            "coefficient",
        )
    ) == pytest.approx(
        {
            "temperature_c": 2,
            "rain_mm": 0,
            "cloud_share": 0,
            "screen_minutes_yday": 0,
            "late_screen_minutes_yday": -0.01,
        },
        abs=1e-9,
    )
