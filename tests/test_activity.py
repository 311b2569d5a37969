"""Test hourly bucket labels, exact rounding and load selection against hand-computed values."""

import json
from decimal import Decimal

import pytest

from pulsehouse.analytics.hourly import aggregate_steps_by_utc_hour
from pulsehouse.sources.inputs import PAYLOADS, SUBJECTS
from pulsehouse.sources.payloads import Loads
from pulsehouse.staging.activity import compute_bucket_statistics
from pulsehouse.staging.facts import (
    CALORIES,
    DEFAULT_RULES,
    DISTANCE,
    HEARTRATE,
    SEDENTARY,
    STEPS,
    FactRules,
)
from tests.builders import (
    make_activity_payload,
    make_activity_body,
    make_source_df,
    instant,
    make_payload,
    collect_sorted_rows,
    parse_local_time,
)


def collect_staged_rows(spark, fact, payloads, rules=DEFAULT_RULES):
    return collect_sorted_rows(
        fact.stage(make_source_df(spark, PAYLOADS, payloads), rules), *fact.column_types
    )


def test_hourly_buckets_are_labelled_by_local_end_time(spark):
    samples = [("23:59", 6), ("00:00", 3), ("02:30", 1), ("00:59:59", 4), ("01:00", 5)]
    assert collect_staged_rows(
        spark, STEPS, [make_activity_payload("steps", "03-12", samples)]
    ) == [
        (parse_local_time("03-12 01:00"), 7),
        (parse_local_time("03-12 02:00"), 5),
        (parse_local_time("03-12 03:00"), 1),
        (parse_local_time("03-13 00:00"), 6),
    ]


@pytest.mark.parametrize(
    ("fact", "values", "expected"),
    [
        (CALORIES, [(1.0015, 10), (1.0015, 10), (2.0005, 12)], ["10.67", "4.01"]),
        (DISTANCE, [(0.001,), (0.001665,)], ["2.67"]),
        (DISTANCE, [("0.002664999999999999",)], ["2.66"]),
        (SEDENTARY, [(1,), (0,), ("1.000000000000000001",)], ["2.000000000000000001"]),
        (HEARTRATE, [(60,), (61,), (61,), ("n/a",)], ["60.67", "61", "60"]),
        (
            HEARTRATE,
            [("60.004999999999999999",), ("60.005",)],
            ["60.00", "60.005", "60.004999999999999999"],
        ),
        (HEARTRATE, [(-0.01,), (0,)], ["-0.01", "0", "-0.01"]),
    ],
)
def test_measures_use_exact_decimal_arithmetic(spark, fact, values, expected):
    payload = make_activity_payload(
        fact.record_type, "03-01", [("10:00", *value) for value in values]
    )
    assert collect_staged_rows(spark, fact, [payload]) == [
        (parse_local_time("03-01 11:00"), *map(Decimal, expected))
    ]


def test_unquoted_number_preserves_digits_beyond_double_precision(spark):
    digits = "0.123456789012345678"
    body = json.dumps(
        make_activity_body("sedentary", "03-01", [("10:00", digits)])
    ).replace(f'"{digits}"', digits)
    assert collect_staged_rows(
        spark, SEDENTARY, [make_payload("sedentary", "03-01", body, "03-02 20:30")]
    )[0][1] == Decimal(digits)


@pytest.mark.parametrize(
    ("loads", "expected"),
    [(Loads.AS_GIVEN, [1, 1, 2, 4]), (Loads.EVERY, [1, 2, 4]), (Loads.CURRENT, [2])],
)
def test_load_selection(spark, loads, expected):
    first_load = make_activity_payload("steps", "03-01", [("10:00", 1)], "03-02 20:30")
    second_load = make_activity_payload("steps", "03-01", [("10:00", 2)], "03-03 20:30")
    mismatched_date_load = make_payload(
        "steps",
        "03-01",
        make_activity_body("steps", "03-04", [("10:00", 4)]),
        "03-05 20:30",
    )
    rows = collect_staged_rows(
        spark,
        STEPS,
        [first_load, first_load, second_load, mismatched_date_load],
        FactRules(loads=loads),
    )
    assert [steps for _, steps in rows] == expected


@pytest.mark.parametrize(("minutes", "buckets"), [(1, 4), (30, 3), (90, 2), (1440, 1)])
def test_valid_bucket_widths_preserve_total(spark, minutes, buckets):
    payload = make_activity_payload(
        "steps",
        "03-01",
        [("00:00", 1), ("00:29", 2), ("00:30", 4), ("23:59", 8), ("12:00", None)],
    )
    rows = collect_sorted_rows(
        compute_bucket_statistics(
            make_source_df(spark, PAYLOADS, [payload]), minutes * 60
        ),
        "recorded_time",
        "total",
    )
    assert (len(rows), sum(total for _, total in rows), rows[-1][0]) == (
        buckets,
        15,
        parse_local_time("03-02 00:00"),
    )


def test_rejects_bucket_width_that_does_not_divide_a_day(spark):
    with pytest.raises(ValueError, match="divide a day"):
        compute_bucket_statistics(make_source_df(spark, PAYLOADS, []), 7 * 60)


def test_dst_gap_and_overlap_use_pre_transition_offset(spark):
    dst_gap_payload = make_activity_payload("steps", "03-12", [("02:30", 1)])
    dst_overlap_payload = make_activity_payload("steps", "11-05", [("01:30", 2)])
    hourly_df = aggregate_steps_by_utc_hour(
        make_source_df(spark, PAYLOADS, [dst_gap_payload, dst_overlap_payload]),
        make_source_df(spark, SUBJECTS, []),
    )
    assert collect_sorted_rows(hourly_df, "hour_end", "num_steps") == [
        (instant("03-12 11:00"), 1),
        (instant("11-05 09:00"), 2),
    ]
