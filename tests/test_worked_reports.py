"""Report tests on a synthetic single-subject dataset small enough to compute every expected row by hand."""

import json
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from pulsehouse.analytics.schema_census import profile_payload_schemas
from pulsehouse.queries.catalog import QUERIES
from pulsehouse.sources.inputs import INPUTS, LISTINGS, LOAD_RUNS, PAYLOADS, SUBJECTS
from tests.builders import (
    make_activity_payload,
    parse_day,
    format_device_time,
    make_source_df,
    instant,
    make_listing,
    make_sleep_log,
    make_sleep_payload,
    make_payload,
    make_response,
    collect_sorted_rows,
    table,
    parse_local_time,
)

FIRST = parse_day("03-01")
SECOND = parse_day("03-02")
THIRD = parse_day("03-03")
EARLY, LATE = "03-01 12:00", "03-02 20:30"

# Wake intervals: one within the first stage, one spanning two stages and one after the last. REM overlaps deep sleep.
MAIN_SLEEP_LOG = make_sleep_log(
    [
        ("03-01 23:30", "light", 3600),
        ("03-02 00:30", "deep", 1800),
        ("03-02 00:50", "rem", 1860),
    ],
    [
        ("03-01 23:40", "wake", 60),
        ("03-02 00:29", "wake", 120),
        ("03-02 02:00", "wake", 30),
    ],
    dateOfSleep="2023-03-02",
    startTime=format_device_time("03-01 23:30"),
    efficiency=90,
    minutesAsleep=110,
)
STEP_SAMPLES = [
    ("10:00", 40),
    ("21:00", 500),
    ("21:05", 9500),
    ("21:10", 499),
    ("21:10", None),
]
INVALID_SAMPLES = [("25:00", 7), json.dumps({"time": "10:05:00", "value": 100})]
RELOAD_PAYLOAD = make_activity_payload(
    "steps", "03-01", STEP_SAMPLES + INVALID_SAMPLES, LATE, interval=5, total="10600"
)
STUDY_INPUTS = {
    PAYLOADS: [
        make_activity_payload(
            "steps", "03-01", [("09:00", 5), ("10:00", 30)], EARLY, interval=5
        ),
        RELOAD_PAYLOAD,
        RELOAD_PAYLOAD,
        make_payload("steps", "03-02", {"errors": []}, "03-03 20:30"),
        make_payload("steps", "03-03", "<html>", "03-04 20:30"),
        make_activity_payload(
            "distance",
            "03-01",
            [("21:00", 0.5), ("21:09:59", 0.25), ("21:10", 1)],
            total="2",
        ),
        make_activity_payload(
            "heartrate",
            "03-01",
            [("21:05", 120), ("21:00", 100), ("23:30", 60), ("23:40", 70)],
        ),
        make_activity_payload(
            "heartrate",
            "03-02",
            [("00:10", 50), ("00:30", 44), ("00:55", 48), ("01:21", 80)],
        ),
        make_activity_payload(
            "sedentary",
            "03-01",
            [("22:30", 30), ("23:00", 29), ("23:30", 30)],
            interval=30,
            total="89",
        ),
        make_activity_payload(
            "sedentary", "03-02", [("00:00", 30)], interval=30, total=None
        ),
        make_sleep_payload("03-02", [MAIN_SLEEP_LOG], totalMinutesAsleep=110),
    ],
    LISTINGS: [
        make_listing(
            "03-03 20:40",
            [
                make_response("03-02 18:00", happiness_level="5"),
                make_response("03-02 16:00", happiness_level="1"),
                make_response("03-03 16:00", happiness_level="3"),
            ],
        )
    ],
    LOAD_RUNS: [
        (1, 1, instant("03-03 07:59"), None),
        (2, 1, instant("03-03 08:00"), None),
        (3, 1, instant("03-02 20:30"), "2023-3-1"),
    ],
    SUBJECTS: [(1, None, None, None, SECOND)],
}

EXPECTED_REPORTS = {
    "daily_activity": [
        (1, FIRST, 10_539, 89, None, 1750, Decimal("87.5"), None),
        (1, SECOND, None, 30, None, None, Decimal("55.5"), 110),
    ],
    "morning_factors": [
        (
            1,
            SECOND,
            None,
            5,
            *[None] * 8,
            "happy",
            110,
            90,
            -30,
            10_539,
            89,
            Decimal("87.5"),
        ),
        (
            1,
            THIRD,
            None,
            3,
            *[None] * 8,
            "neutral",
            None,
            None,
            None,
            None,
            30,
            Decimal("55.5"),
        ),
    ],
    "sleep_architecture": [
        (
            1,
            SECOND,
            parse_local_time("03-01 23:30"),
            parse_local_time("03-02 01:21"),
            7200,
            60,
            1,
            0.25,
            4800,
        )
    ],
    "sleep_stage_transitions": [
        (1, "deep", "rem", 1, 1, 1800),
        (1, "light", "deep", 1, 1, 3600),
    ],
    "sleep_lost_wakes": [
        (
            1,
            SECOND,
            1,
            parse_local_time("03-02 00:29"),
            parse_local_time("03-02 00:31"),
            2,
            120,
            "straddles",
        ),
        (
            1,
            SECOND,
            2,
            parse_local_time("03-02 02:00"),
            parse_local_time("03-02 02:00:30"),
            0,
            0,
            "outside",
        ),
    ],
    "heartrate_by_sleep_stage": [
        (1, SECOND, "deep", 1800, 2, 46, 44, 48),
        (1, SECOND, "light", 3540, 2, 55, 50, 60),
        (1, SECOND, "rem", 1860, 1, 48, 48, 48),
        (1, SECOND, "wake", 60, 1, 70, 70, 70),
    ],
    "activity_before_bed": [
        (1, SECOND, parse_local_time("03-01 23:30"), 90, 110, 10_499, 110)
    ],
    "sedentary_bouts": [
        (1, parse_local_time("03-01 23:30"), parse_local_time("03-02 00:30"), 60)
    ],
    "workout_bouts": [
        (
            1,
            parse_local_time("03-01 21:00"),
            parse_local_time("03-01 21:10"),
            10_000,
            0.75,
            110,
            120,
        )
    ],
    "wear_gaps": [
        (1, parse_local_time("03-01 21:05"), parse_local_time("03-01 23:30"), 8700, 0)
    ],
    "step_goal_streaks": [(1, FIRST, FIRST, 1, 10_539, True)],
    "load_run_plan": [
        (1, 1, FIRST, "ready", 5),
        (2, 1, SECOND, "token_expired", 0),
        (3, 1, None, "bad_date", 0),
    ],
    "fact_high_water_marks": [
        ("calories", 1, parse_local_time("02-21"), True, 0),
        ("distance", 1, parse_local_time("03-01 22:00"), False, 0),
        ("heartrate", 1, parse_local_time("03-02 02:00"), False, 0),
        ("sedentary", 1, parse_local_time("03-02 01:00"), False, 0),
        ("sleep", 1, parse_local_time("03-02 02:00"), False, 0),
        ("sleep_daily_summary", 1, parse_local_time("03-02"), False, 0),
        ("steps", 1, parse_local_time("03-01 22:00"), False, 0),
    ],
    "payload_quality_report": [
        (1, "distance", 1, 0, 0, 0, 0, 0, 0),
        (1, "heartrate", 2, 0, 0, 0, 0, 0, 0),
        (1, "sedentary", 2, 0, 0, 0, 0, 0, 0),
        (1, "sleep", 1, 0, 0, 0, 0, 0, 0),
        (1, "steps", 4, 1, 1, 1, 2, 1, 1),
    ],
    "landing_gaps": [
        (1, "calories", FIRST, THIRD, 3, 0),
        (1, "distance", SECOND, THIRD, 2, 0),
        (1, "heartrate", THIRD, THIRD, 1, 0),
        (1, "sedentary", THIRD, THIRD, 1, 0),
        (1, "sleep", FIRST, FIRST, 1, 0),
        (1, "sleep", THIRD, THIRD, 1, 0),
        (1, "steps", SECOND, THIRD, 2, 2),
    ],
    "late_rows_report": [
        (1, "distance", instant("03-01 23:59"), FIRST, parse_local_time("02-21"), 1, 0),
        (
            1,
            "heartrate",
            instant("03-01 23:59"),
            FIRST,
            parse_local_time("02-21"),
            2,
            0,
        ),
        (
            1,
            "heartrate",
            instant("03-02 23:59"),
            SECOND,
            parse_local_time("03-02"),
            2,
            0,
        ),
        (
            1,
            "sedentary",
            instant("03-01 23:59"),
            FIRST,
            parse_local_time("02-21"),
            2,
            0,
        ),
        (
            1,
            "sedentary",
            instant("03-02 23:59"),
            SECOND,
            parse_local_time("03-02"),
            1,
            0,
        ),
        (1, "sleep", instant("03-02 23:59"), SECOND, parse_local_time("02-21"), 3, 0),
        (1, "steps", instant(EARLY), FIRST, parse_local_time("02-21"), 2, 0),
        (1, "steps", instant(LATE), FIRST, parse_local_time("03-01 11:00"), 1, 1),
    ],
    "reload_changes": [
        (
            1,
            "steps",
            instant(LATE),
            parse_local_time("03-01 10:00"),
            instant(EARLY),
            "removed",
            5,
            None,
        ),
        (
            1,
            "steps",
            instant(LATE),
            parse_local_time("03-01 11:00"),
            instant(EARLY),
            "changed",
            30,
            40,
        ),
        (
            1,
            "steps",
            instant(LATE),
            parse_local_time("03-01 22:00"),
            instant(EARLY),
            "added",
            None,
            10_499,
        ),
    ],
    "most_reloaded_days": [(1, FIRST, 6, 11), (1, SECOND, 4, 11), (1, THIRD, 1, 11)],
    "daily_total_reconciliation": [
        (1, "distance", FIRST, 2, 3, Decimal("1.75"), Decimal("0.25"), False),
        (1, "sedentary", FIRST, 89, 3, 89, 0, True),
        (1, "sedentary", SECOND, None, 1, 30, None, None),
        (1, "steps", FIRST, 10_600, 4, 10_539, 61, True),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("worked"))
    for source in INPUTS:
        pq.write_table(
            table(source, STUDY_INPUTS.get(source, [])), source.path_in(input_dir)
        )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: collect_sorted_rows(query(spark, input_dir)),
                QUERIES[name],
            )
            for name in EXPECTED_REPORTS
        }


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == EXPECTED_REPORTS[name]


def test_schema_profile_detects_duplicate_keys_and_outlier_array_elements(spark):
    elements = '{"t":"x","v":1},{"t":"y","v":-2.5e3},{"t":"z","v":"3"},{"t":"","v":4},{"t":"","v":null},{"t":"","w":1}'
    bodies = ['{"a":{"b":1},"a":"x"}', f'{{"a": [{elements}], "7\\"": [true, []]}}']
    early_ts, late_ts = instant(EARLY), instant(LATE)
    payloads = [
        make_payload("steps", "03-01", body, loaded_at)
        for body, loaded_at in zip(bodies, (EARLY, LATE))
    ]
    assert collect_sorted_rows(
        profile_payload_schemas(make_source_df(spark, PAYLOADS, payloads * 2)),
        "path",
        "kind",
        "payloads",
        "last_seen_at",
    ) == [
        ('$.7"', "array", 1, late_ts),
        ('$.7"[]', "array", 1, late_ts),
        ('$.7"[]', "boolean", 1, late_ts),
        ("$.a", "array", 1, late_ts),
        ("$.a", "object", 1, early_ts),
        ("$.a", "string", 1, early_ts),
        ("$.a.b", "number", 1, early_ts),
        ("$.a[]", "object", 1, late_ts),
        ("$.a[].t", "string", 1, late_ts),
        ("$.a[].v", "null", 1, late_ts),
        ("$.a[].v", "number", 1, late_ts),
        ("$.a[].v", "string", 1, late_ts),
        ("$.a[].w", "number", 1, late_ts),
    ]
