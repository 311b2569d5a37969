"""Test sleep timelines, hourly minutes and summaries on hand-computed and randomly generated nights."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from pulsehouse.sources.inputs import PAYLOADS
from pulsehouse.staging.facts import SLEEP_HOURS, SLEEP_SUMMARY, FactRules
from pulsehouse.staging.sleep import Logs, Split, timeline
from pulsehouse.staging.views import register_staging_views
from tests.builders import (
    make_source_df,
    make_sleep_log,
    make_sleep_payload,
    collect_sorted_rows,
    parse_local_time,
)


def make_single_night_df(spark, stages, wakes=()):
    def add_date_prefix(spans):
        return [(f"03-01 {time}", level, seconds) for time, level, seconds in spans]

    return make_source_df(
        spark,
        PAYLOADS,
        [
            make_sleep_payload(
                "03-01",
                [make_sleep_log(add_date_prefix(stages), add_date_prefix(wakes))],
            )
        ],
    )


@pytest.mark.parametrize(
    ("wakes", "expected"),
    [
        ([], ["01:00-01:10 light"]),
        ([("01:00", 60)], ["01:00-01:01 wake", "01:01-01:10 light"]),
        ([("01:09", 60)], ["01:00-01:09 light", "01:09-01:10 wake"]),
        ([("01:09", 120), ("03:00", 60)], ["01:00-01:10 light"]),
        (
            [("01:06", 60), ("01:02", 120)],
            [
                "01:00-01:02 light",
                "01:02-01:04 wake",
                "01:04-01:06 light",
                "01:06-01:07 wake",
                "01:07-01:10 light",
            ],
        ),
        (
            [("01:00", 360), ("01:05", 300)],
            ["01:00-01:06 wake", "01:05-01:10 wake", "01:06-01:05 light"],
        ),
    ],
    ids=[
        "none",
        "at start",
        "at end",
        "straddling and outside",
        "unordered",
        "overlapping",
    ],
)
def test_timeline_splits_stage_around_contained_wakes(spark, wakes, expected):
    payloads_df = make_single_night_df(
        spark,
        [("01:00", "light", 600)],
        [(time, "wake", seconds) for time, seconds in wakes],
    )
    segments = collect_sorted_rows(
        timeline(payloads_df), "start_time", "end_time", "level"
    )
    assert [
        f"{start:%H:%M}-{end:%H:%M} {level}" for start, end, level in segments
    ] == expected


@pytest.mark.parametrize(
    ("stage", "split", "expected"),
    [
        (("01:30", "deep", 9900), Split.ONCE, {2: 30, 5: 135}),
        (("01:30", "deep", 9900), Split.EXACT, {2: 30, 3: 60, 4: 60, 5: 15}),
        (("03:30", "deep", 1800), Split.ONCE, {4: 30, 5: 0}),
        (("03:30", "deep", 1800), Split.EXACT, {4: 30}),
        (("03:30", "deep", 0), Split.EXACT, {}),
        (("01:10", "restless", 600), Split.ONCE, {2: 0}),
    ],
)
def test_stage_minutes_are_allocated_to_hourly_buckets(spark, stage, split, expected):
    hourly_df = SLEEP_HOURS.stage(
        make_single_night_df(spark, [stage]), FactRules(split=split)
    )
    assert {
        time.hour: minutes
        for time, minutes in collect_sorted_rows(hourly_df, "recorded_time", "deep")
    } == expected


def test_staging_views_return_expected_rows_for_one_night(spark):
    wakes = [
        ("03:52:30", "wake", 90),
        ("03:59:30", "wake", 60),
        ("04:43:30", "wake", 30),
    ]
    register_staging_views(
        make_single_night_df(spark, [("03:48:30", "light", 3540)], wakes)
    )
    assert spark.table("stg_sleep").count() == 7
    assert collect_sorted_rows(
        spark.table("int_sleep"), "recorded_time", "level_light", "level_wake", "log_id"
    ) == [
        (parse_local_time("03-01 04:00"), 570, 120, "40000000001"),
        (parse_local_time("03-01 05:00"), 2790, 60, "40000000001"),
    ]
    summary_df = spark.table("stg_sleep_daily_summary")
    assert collect_sorted_rows(summary_df, "logId", "isMainSleep", "dateOfSleep") == [
        ("40000000001", "true", None)
    ]


def test_four_wakes_split_light_sleep_into_nine_segments(spark):
    wakes = [
        ("03:52:30", "wake", 90),
        ("03:57:30", "wake", 30),
        ("04:03:00", "wake", 60),
        ("04:43:30", "wake", 30),
    ]
    payloads_df = make_single_night_df(spark, [("03:48:30", "light", 3540)], wakes)
    boundaries = "03:48:30 03:52:30 03:54:00 03:57:30 03:58:00 04:03:00 04:04:00 04:43:30 04:44:00 04:47:30".split()
    assert collect_sorted_rows(
        timeline(payloads_df), "start_time", "end_time", "level"
    ) == [
        (
            parse_local_time(f"03-01 {boundaries[i]}"),
            parse_local_time(f"03-01 {boundaries[i + 1]}"),
            ("light", "wake")[i % 2],
        )
        for i in range(9)
    ]
    assert collect_sorted_rows(SLEEP_HOURS.stage(payloads_df), "light", "wake") == [
        (9.5, 2),
        (46, 1.5),
    ]


def test_timeline_isolates_loads_and_subjects_with_same_log_id(spark):
    stage = ("03-01 01:00", "light", 600)
    wake = ("03-01 01:02", "wake", 60)
    payloads = [
        make_sleep_payload("03-01", [make_sleep_log([stage])], "03-01 20:30"),
        make_sleep_payload("03-01", [make_sleep_log([], [wake])], "03-02 20:30"),
        make_sleep_payload(
            "03-01", [make_sleep_log([], [wake])], "03-01 20:30", subject=2
        ),
    ]
    assert collect_sorted_rows(
        timeline(make_source_df(spark, PAYLOADS, payloads)), "level"
    ) == [("light",)]


@pytest.mark.parametrize(
    ("logs", "expected"),
    [
        (Logs.FIRST, [(False, 30)]),
        (Logs.MAIN, [(True, 450)]),
        (Logs.ALL, [(False, 30), (True, 450)]),
    ],
)
def test_sleep_summary_respects_log_selection(spark, logs, expected):
    nap = make_sleep_log(isMainSleep=False, duration=1_800_000)
    nap_first_payload = make_sleep_payload(
        "03-01", [nap, make_sleep_log(duration=27_059_999)], totalSleepRecords=2
    )
    empty_payload = make_sleep_payload("03-02", [], totalSleepRecords=0)
    summaries_df = SLEEP_SUMMARY.stage(
        make_source_df(spark, PAYLOADS, [nap_first_payload, empty_payload]),
        FactRules(logs=logs),
    )
    assert collect_sorted_rows(
        summaries_df, "is_main_sleep", "duration", "total_sleep_records"
    ) == [
        (None, None, 0),
        *[(*row, 2) for row in expected],
    ]


def make_random_spans(rng, levels, max_minutes):
    """Generate up to eight spans around a DST transition. Spans may overlap, repeat or have zero duration."""
    starts = [
        parse_local_time("03-11 22:00") + timedelta(minutes=rng.randint(0, 360))
        for _ in range(rng.randint(0, 8))
    ]
    return [
        (f"{start:%m-%d %H:%M}", rng.choice(levels), rng.randint(0, max_minutes) * 60)
        for start in starts
    ]


def test_splitting_and_hourly_allocation_preserve_total_duration(spark):
    rng = random.Random(2)
    nights = [
        (
            make_random_spans(rng, ["light", "rem", "deep"], 200),
            make_random_spans(rng, ["wake"], 20),
        )
        for _ in range(500)
    ]
    payloads_df = make_source_df(
        spark,
        PAYLOADS,
        [
            make_sleep_payload("03-12", [make_sleep_log(*night)], subject=i)
            for i, night in enumerate(nights)
        ],
    )
    expected = Counter(
        {
            i: sum(seconds for *_, seconds in stages)
            for i, (stages, _) in enumerate(nights)
        }
    )
    actual = Counter()
    for subject, *minutes in collect_sorted_rows(
        SLEEP_HOURS.stage(payloads_df), "subject_id", "light", "rem", "deep", "wake"
    ):
        actual[subject] += round(sum(minutes) * 60)
    assert actual == expected
