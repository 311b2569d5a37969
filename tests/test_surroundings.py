"""Test weather and screen time aggregation on hand-computed days, and the regression of mood on both."""

from datetime import timedelta

import numpy as np
import pytest

from pulsehouse.models.surroundings import regress_moods_on_surroundings
from pulsehouse.plans.screen_time import build_screen_time
from pulsehouse.plans.weather import load_weather
from pulsehouse.sources.inputs import APP_SESSIONS, SUBJECTS, WEATHER
from tests.builders import (
    parse_day,
    make_source_df,
    instant,
    collect_sorted_rows,
    parse_local_time,
)

OSLO_TZ = "Europe/Oslo"


def report(
    station_id, observed_at, readings, loaded_at="03-06 12:00", time_zone=OSLO_TZ
):
    return station_id, time_zone, instant(observed_at), instant(loaded_at), *readings


def test_daily_weather_weights_hours_equally_and_applies_corrections_in_any_order(
    spark, warehouse
):
    """Sunday's hourly means are 3 and 9 degrees. An invalid correction then removes the only report for Monday, in the next week."""
    initial_reports = [
        report(1, "03-05 10:00", (2.0, 1.0, 0.5)),
        report(2, "03-05 10:59", (4.0, 3.0, None)),
        report(1, "03-05 22:59", (9.0, 0.5, 1.5)),
        report(1, "03-05 23:00", (0.0, 0.0, 0.0)),
    ]
    corrections = [
        report(1, "03-05 10:00", (8.0, 1.0, 0.5), "03-09"),
        report(1, "03-05 23:00", (0.0,) * 3, "03-09", "oslo"),
    ]
    load_weather(make_source_df(spark, WEATHER, initial_reports * 2), warehouse)
    assert collect_sorted_rows(warehouse.daily_weather.read()) == [
        (OSLO_TZ, parse_day("03-05"), 2, 3, 6, 2.5, 0.5),
        (OSLO_TZ, parse_day("03-06"), 1, 1, 0, 0, 0),
    ]
    for batch in (corrections, initial_reports):
        load_weather(make_source_df(spark, WEATHER, batch), warehouse)
        assert collect_sorted_rows(warehouse.daily_weather.read()) == [
            (OSLO_TZ, parse_day("03-05"), 2, 3, 7.5, 2.5, 0.5)
        ]
    assert warehouse.weather_reports.read().count() == 6
    expected_reasons = [
        "implausible_cloud_share",
        "missing_cloud_share",
        "unknown_zone",
    ]
    assert collect_sorted_rows(warehouse.refused_weather.read(), "reason") == [
        (reason,) for reason in expected_reasons
    ]


def test_screen_time_merges_overlaps_and_handles_dst_transitions(spark, warehouse):
    sessions = [
        (1, "a", "03-01 09:10", "03-01 09:25"),
        (1, "a", "03-01 09:15", "03-01 09:30"),
        (1, "b", "03-01 09:20", "03-01 09:45:30"),
        (1, None, "03-01 09:50", "03-01 11:00"),
        (1, "a", "10-29 00:30", "10-29 01:45"),
        (2, "b", "03-12 09:40", "03-12 10:10"),
        (2, "B", "03-12 10:00", "03-12 10:10"),
        (2, "a", "03-13 10:00", "03-14 10:00:01"),
        (2, "a", "03-13 10:00", "03-13 10:00"),
    ]
    rows = [
        (session_id, subject, app, instant(start), instant(end))
        for session_id, (subject, app, start, end) in enumerate(sessions)
    ]
    build_screen_time(
        make_source_df(spark, APP_SESSIONS, rows * 2),
        make_source_df(spark, SUBJECTS, [(1, None, OSLO_TZ, None, None)]),
        warehouse,
    )
    assert collect_sorted_rows(warehouse.screen_time.read()) == [
        (1, parse_local_time("03-01 11:00"), 45.5, 4, "b"),
        (1, parse_local_time("03-01 12:00"), 60, 1, None),
        (1, parse_local_time("10-29 03:00"), 75, 1, "a"),
        (2, parse_local_time("03-12 02:00"), 20, 1, "b"),
        (2, parse_local_time("03-12 04:00"), 10, 2, "B"),
    ]
    assert collect_sorted_rows(
        warehouse.refused_sessions.read(), "session_id", "reason"
    ) == [(7, "too_long"), (8, "no_length")]


def test_regression_recovers_known_temperature_and_late_screen_time_effects(spark):
    rng = np.random.default_rng(0)
    reports, sessions, mornings = [], [], []
    for day_offset in range(40):
        observed_at = instant("01-10 06:00") + timedelta(days=day_offset)
        temperature = rng.normal(0, 5)
        reports.append(
            (
                1,
                OSLO_TZ,
                observed_at,
                observed_at,
                temperature,
                rng.random(),
                rng.random(),
            )
        )
        for subject in range(4):
            late_minutes, daytime_minutes = rng.integers(1, 120, 2).tolist()
            for start, minutes in (
                (observed_at - timedelta(hours=10), late_minutes),
                (observed_at - timedelta(hours=20), daytime_minutes),
            ):
                sessions.append(
                    (
                        len(sessions),
                        subject,
                        "video",
                        start,
                        start + timedelta(minutes=minutes),
                    )
                )
            rating = (
                subject + 0.1 * temperature - 0.01 * late_minutes + rng.normal(0, 0.001)
            )
            mornings.append(
                (
                    subject,
                    observed_at.date(),
                    rating,
                    rating,
                    rating,
                    rng.normal(400, 30),
                    rng.normal(8000, 900),
                )
            )
    columns = [
        "subject_id",
        "recorded_date",
        "motivated_level",
        "happiness_level",
        "tiredness_level",
    ]
    coefficients_df = regress_moods_on_surroundings(
        spark.createDataFrame(mornings, [*columns, "minutes_asleep", "steps_yday"]),
        make_source_df(
            spark,
            SUBJECTS,
            [(subject, None, OSLO_TZ, None, None) for subject in range(4)],
        ),
        make_source_df(spark, WEATHER, reports),
        make_source_df(spark, APP_SESSIONS, sessions),
    )
    true_coefficients = {"temperature_c": 0.1, "late_screen_minutes_yday": -0.01}
    estimates = collect_sorted_rows(
        coefficients_df, "factor", "mornings", "coefficient"
    )
    assert len(estimates) == 15
    assert estimates == [
        (factor, 160, pytest.approx(true_coefficients.get(factor, 0), abs=0.001))
        for factor, *_ in estimates
    ]
