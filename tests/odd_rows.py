"""Edge-case rows appended to the sample study. All are synthetic, and many are deliberately malformed."""

import json

from tests.builders import (
    make_activity_payload,
    make_activity_body,
    make_answer,
    parse_day,
    format_device_time,
    instant,
    make_listing,
    make_sleep_log,
    make_sleep_payload,
    make_payload,
    make_response,
)

BIG_ID = 2**62 + 1


def subjects() -> list[tuple]:
    return [
        (1, "students", "Asia/Kolkata", parse_day("03-02"), parse_day("03-01")),
        (2, "(none)", "America/Nowhere", None, None),
        (3, "", "UTC", parse_day("02-26"), parse_day("12-31")),
        (4, "no data", "america/chicago", parse_day("02-27"), None),
        (BIG_ID, None, "America/Asuncion", parse_day("03-20"), None),
    ]


def payloads() -> list[tuple]:
    rows = [
        *_make_malformed_payloads(),
        *_make_edge_case_sample_payloads(),
        *_make_reload_payloads(),
        *_make_bout_payloads(),
        *_make_sleep_payloads(),
    ]
    return rows + rows[::3]


def _make_malformed_payloads() -> list[tuple]:
    valid_body = json.dumps(make_activity_body("steps", "03-01", [("10:00", 5)]))
    bodies = [
        None,
        "",
        " ",
        "null",
        "17",
        "{}",
        f"[{valid_body}]",
        f"{valid_body} trailing",
        f"{valid_body}{valid_body}",
        f"{valid_body},{valid_body}",
        f'{valid_body},null],"closed":""}} <html>',
        f'{{}}],"items":[{valid_body}',
        valid_body[:-1],
        valid_body.replace('"', "'"),
        valid_body.replace("dateTime", "datetime"),
        valid_body.replace("2023-03-01", "2023-3-1"),
        valid_body.replace("2023-03-01", "2023-02-30"),
        valid_body.replace("2023-03-01", "2023-03-27"),
        "<html>\n<h1>502</h1></html>",
        '{"errors": [{"message": "can\'t — später"}], "sleep": []}',
        '{"activities-steps": {"dateTime": "2023-03-01"}}',
        '{"activities-steps": [7, {"dateTime": "2023-03-01"}], "a.b": {"\\u00e4": [[], [[null]], {}]}}',
        '\n {"activities-steps": [{"dateTime": "2023-03-01"}], "activities-steps-intraday": {"dataset": "none"}}\n',
    ]
    return [
        *(
            make_payload("steps", "03-01", body, f"03-02 10:{minute:02}", 2)
            for minute, body in enumerate(bodies)
        ),
        *(
            make_payload(record_type, "02-10", valid_body, "03-02 11:00", 2)
            for record_type in ("", "Steps", "steps ", "other", "a/b=c")
        ),
        make_payload(
            "sleep",
            "03-01",
            '{"sleep": {"logId": 1}, "summary": {"totalMinutesAsleep": 5}}',
            "03-02 10:00",
            2,
        ),
        make_payload(
            "sleep", "03-02", '{"sleep": null, "summary": []}', "03-03 10:00", 2
        ),
        make_payload(
            "sleep",
            "03-03",
            '{"sleep": "[]", "summary": "{\\"totalTimeInBed\\": 1}"}',
            "03-04 10:00",
            2,
        ),
        make_payload("heartrate", "03-01", valid_body, "03-02 10:00", 2),
        make_payload("floors", "03-01", "{}", "03-02 10:00", -5),
    ]


def _make_edge_case_sample_payloads() -> list[tuple]:
    values = [
        1,
        "2",
        " 3 ",
        "+4",
        -5,
        3.0,
        3.5,
        "1e2",
        "1,5",
        "３",
        "\t6",
        "",
        None,
        True,
        [1],
        {"a": 1},
        2**31,
        ".",
    ]
    invalid_times = [
        "24:00:00",
        "7:00:00",
        "07:60:00",
        "07:00:00.5",
        "07:00:00\n",
        "07:00:00,08:00:00",
    ]
    samples = [
        *((f"{hour:02}:30", value, value) for hour, value in enumerate(values)),
        *((time, 1, 10) for time in invalid_times),
        *[None, 5, "x", [], {}, {"value": 1}],
        *[("23:59:59", 7, 11), ("00:00", 1, 10), ("00:00", 1, 11)],
        *[("20:00", 1.0015), ("20:01", 1.0015), ("20:02", 2.0005)],
        *[
            ("21:00", "60.004999999999999999"),
            ("21:01", "60.005"),
            ("22:00", -0.000005),
        ],
        *[("19:00", 2**31 - 1), ("19:01", 9)],
    ]
    record_types = ("steps", "calories", "distance", "sedentary", "heartrate")
    return [
        *(
            make_activity_payload(record_type, "03-12", samples, total=" 1e3 ")
            for record_type in record_types
        ),
        *(
            make_activity_payload(
                record_type, "03-13", [("01:00", "1.2.3"), ("02:00", "99")], total="100"
            )
            for record_type in record_types
        ),
        make_activity_payload(
            "steps", "03-12", [("01:30", 1), ("02:30", 2), ("03:30", 4)], subject=3
        ),
        make_activity_payload(
            "steps", "03-25", [("22:30", 1), ("23:30", 2)], subject=BIG_ID
        ),
        make_activity_payload("heartrate", "03-25", [("22:30", None)], subject=BIG_ID),
        make_activity_payload(
            "heartrate",
            "03-26",
            [("02:30", 61), ("02:31", 61), ("02:32", 60)],
            subject=BIG_ID,
        ),
    ]


def _make_reload_payloads() -> list[tuple]:
    return [
        make_activity_payload("steps", "02-15", [("10:00", 1)], "02-16 20:30", 3),
        make_activity_payload(
            "steps", "02-20", [("22:59", 1), ("23:00", 2)], "02-21 20:30", 3
        ),
        make_activity_payload(
            "calories", "02-20", [("23:30", 1, 10)], "02-21 20:30", 3
        ),
        make_activity_payload(
            "calories", "02-21", [("00:00", 1, 10)], "02-22 20:30", 3
        ),
        make_activity_payload(
            "steps",
            "03-03",
            [("08:00", 10_000), ("09:00", None), ("10:00", 3)],
            "03-03 12:00",
            3,
        ),
        make_activity_payload(
            "steps",
            "03-03",
            [("08:00", 10_000), ("10:00", None), ("11:00", None)],
            "03-04 20:30",
            3,
        ),
        make_activity_payload("steps", "03-03", [], "03-16 20:30", 3),
        make_payload("steps", "03-03", '{"errors": []}', "03-17 20:30", 3),
        make_activity_payload("steps", "03-04", [("08:00", 10_000)], "03-10 00:00", 3),
        make_activity_payload("steps", "03-01", [("08:00", 1)], "02-28 23:00", 3),
        make_activity_payload("steps", "03-01", [], "03-05 23:59:59.999999", 3),
    ]


def _make_bout_payloads() -> list[tuple]:
    return [
        make_activity_payload(
            "sedentary",
            "03-01",
            [("23:45", 15), ("23:15", 15), ("23:30", 16), ("23:30", 0)],
            interval=15,
        ),
        make_activity_payload(
            "sedentary",
            "03-02",
            [("00:00", 5), ("00:03", 5), ("00:08", 5), ("00:10", 5)],
            interval="5",
        ),
        make_activity_payload("sedentary", "03-04", [("12:00", 3000)], interval=3000),
        make_activity_payload("sedentary", "03-05", [("12:00", 60)], interval=60),
        make_activity_payload(
            "sedentary", "03-06", [("14:00:01", 60), ("18:00", 59.999)], interval=60
        ),
        make_activity_payload("sedentary", "03-07", [("12:00", 60)], interval=0),
        make_activity_payload("sedentary", "03-08", [("12:00", 60)], interval=None),
        make_activity_payload(
            "steps",
            "03-01",
            [("23:55", 500), ("23:55", 1), ("20:30", 7), ("20:29:59", 9)],
            interval=5,
        ),
        make_activity_payload(
            "steps", "03-02", [("00:00", 500), ("00:05", 499)], interval=5
        ),
        make_activity_payload(
            "heartrate", "03-01", [("23:00", 70), ("23:30", 90), ("23:58", 120)]
        ),
        make_activity_payload(
            "heartrate",
            "03-02",
            [("00:04:59", 140), ("00:05", 99), ("00:35:01", 50), ("01:05", 52)],
        ),
    ]


def _make_sleep_payloads() -> list[tuple]:
    stages = [
        ("03-02 01:10", "deep", 600),
        ("03-02 01:00", "light", 600),
        ("03-02 01:00", "light", "600"),
        ("03-01 23:30", "rem", 5400),
        ("03-02 01:20", "wake", 0),
        ("03-02 01:20", "Light", 600),
        ("03-02 01:30", "deep", 9900),
        ("03-02 04:30", "light", 1800),
        *[
            ("03-02 05:00", None, 60),
            ("03-02 05:00", "rem", -1),
            ("03-02 05:00", "rem", 1.5),
            None,
            4,
        ],
        {"dateTime": "2023-03-02 05:00:00", "level": "rem", "seconds": 60},
    ]
    short_wakes = [
        ("03-02 01:00", "wake", 60),
        ("03-02 01:09", "wake", 120),
        ("03-02 01:20", "wake", 0),
        ("03-02 01:58", "wake", 300),
        ("03-02 01:59", "wake", 30),
        ("03-02 02:03", "wake", 30),
        ("03-02 02:03", "wake", 30),
        ("03-02 04:20", "wake", 30),
        ("03-02 04:59", "restless", 60),
    ]
    summary = {
        "light": {"count": 3, "minutes": "47"},
        "gone": {"minutes": 0},
        "deep": None,
        "rem": 90,
    }
    time_range = {
        "startTime": format_device_time("03-01 23:30"),
        "endTime": format_device_time("03-02 05:00"),
    }
    main_log = make_sleep_log(
        stages,
        short_wakes,
        levels={"summary": summary},
        dateOfSleep="2023-03-02",
        duration=27_059_999,
        **time_range,
    )
    nap_log = make_sleep_log(
        [("03-03 14:00", "asleep", 1800)],
        isMainSleep=False,
        minutesAsleep=0,
        endTime=format_device_time("03-02 05:00"),
    )
    inverted_time_range = {
        "startTime": format_device_time("03-12 03:00"),
        "endTime": format_device_time("03-12 02:30"),
    }
    return [
        make_sleep_payload(
            "03-02", [main_log], totalMinutesAsleep=" 300 ", totalTimeInBed=40_000
        ),
        make_sleep_payload(
            "03-02",
            [main_log | {"efficiency": "n/a", "minutesAsleep": "300"}],
            "03-11 20:30",
        ),
        make_sleep_payload(
            "03-03",
            [
                nap_log,
                make_sleep_log(
                    [("03-03 01:00", "light", 60)], isMainSleep="true", logId="ä 1"
                ),
                make_sleep_log(),
            ],
        ),
        make_sleep_payload("03-04", [], totalMinutesAsleep=0),
        make_sleep_payload(
            "03-05",
            [
                make_sleep_log(
                    [("03-05 01:00", "light", 60)],
                    isMainSleep="TRUE",
                    duration=-90_000,
                    logId=None,
                )
            ],
        ),
        make_sleep_payload(
            "03-06",
            [
                {
                    "isMainSleep": True,
                    "levels": "none",
                    "dateOfSleep": "2023-03-06T00:00",
                }
            ],
        ),
        make_sleep_payload(
            "03-12",
            [
                make_sleep_log(
                    [("03-12 01:45", "light", 200_000)],
                    [("03-12 02:30", "wake", 60)],
                    **inverted_time_range,
                )
            ],
        ),
    ]


def make_listing_rows() -> list[tuple]:
    answers = {
        "z": make_answer("410109da", "1"),
        "361dcf07": make_answer("410109da", "2", "5"),
        "a": make_answer("410109da"),
        "b": make_answer(None, "3"),
        "c": make_answer("unknown", " müde\n🙂 ", None),
        "d": {"questionId": "6a8fa3ad", "textAnswers": "none"},
        "e": None,
    }
    initial_responses = [
        make_response(
            "03-02 07:59:59.123",
            "a",
            happiness_level="4",
            meals_yday=["x", "y"],
            snack_amount_yday=" 3 ",
        ),
        make_response(
            "03-02 08:00",
            "b",
            happiness_level="1.5",
            meals_yday=["Breakfast", "Lunch", "Tea"],
        ),
        make_response(
            "03-02 08:00",
            "b",
            happiness_level=2,
            meals_yday="breakfast",
            minutes_exercises_yday="40000",
        ),
        {"responseId": "no time", "lastSubmittedTime": "2023-03-02T08:00:00+00:00"},
        None,
        42,
        make_response(
            "03-01 23:30",
            None,
            tiredness_level="-5",
            meals_yday=[None],
            minutes_exercises_yday="1441",
        ),
        make_response("03-02 23:30", "c") | {"answers": answers},
        make_response("03-02 23:30:00.001", "d") | {"answers": None},
        {"responseId": "old", "lastSubmittedTime": "2023-01-01T00:00:00.900Z"},
    ]
    same_second_response = make_response("03-03 20:40:05.900", "e", happiness_level="5")
    future_response = make_response("03-12 12:00", "f", happiness_level="3")
    rows = [
        make_listing("03-03 20:40:05.100", initial_responses),
        make_listing("03-04 20:40", [*initial_responses, same_second_response]),
        make_listing(
            "03-05 20:40",
            [
                make_response("03-04 10:00", "a", happiness_level="5"),
                *initial_responses[1:],
            ],
        ),
        make_listing("03-06 20:40", [future_response]),
        make_listing(
            "03-07 20:40", [future_response, make_response("03-07 10:00", "g")]
        ),
        make_listing("03-11 20:40", [future_response]),
        make_listing("03-13 20:40", [*initial_responses, future_response]),
        make_listing("03-14 20:40", [*initial_responses, future_response]),
        make_listing("03-15 20:40", None),
        make_listing("03-16 20:40", "{}"),
        make_listing("03-17 20:40", '{"responses": 1}'),
        make_listing("03-17 21:40", '{"responses": "[]"}'),
        make_listing("03-18 20:40", '{"responses": []}x'),
        make_listing(
            "03-01 20:40", [make_response("03-01 16:00", "a", happiness_level="2")], 2
        ),
        make_listing("03-12 20:40", [], 2),
        make_listing("03-12 20:40", "<html>", 3),
    ]
    return rows + rows[::2]


def make_load_run_rows() -> list[tuple]:
    runs = [
        (1, "03-02 07:59:59", None),
        (1, "03-02 08:00", None),
        (1, "03-02 08:00", ""),
        (1, "03-02 08:10", "2023-03-01 "),
        (1, "03-02 08:20:00.000001", "2023-02-30"),
        (2, "03-09 23:55", "2023-03-01"),
        (2, "03-10 00:05", "2023-3-1"),
        (9, "03-12 23:50", None),
        (9, "03-13 00:00", "２０２３-03-01"),
    ]
    return [
        (-i, subject_id, instant(run_time), manual_date)
        for i, (subject_id, run_time, manual_date) in enumerate(runs, start=1)
    ]


def make_weather_rows() -> list[tuple]:
    reports = [
        (-1, "Asia/Kathmandu", "03-05 18:14:59", "03-06 00:00", -90.0, 400.0, 1.0),
        (-1, "Asia/Kathmandu", "03-05 18:15", "03-06 00:00", 60.1, float("nan"), None),
        (-2, "Pacific/Chatham", "01-02 00:00", "01-02 01:00", 1.0, 1.0, 0.5),
        (-2, "Nowhere/Town", "01-02 00:00", "03-20 01:00", 2.0, 1.0, 0.5),
        (-3, "America/Asuncion", "03-26 02:30", "03-26 05:00", 0.1, 1.0, 0.0),
        (-3, "America/Asuncion", "03-26 03:30", "03-26 05:00", -0.1, 3.0, -0.0),
        (-4, None, "03-01 00:00", "03-01 01:00", 1.0, 1.0, 0.5),
    ]
    return [
        (*report[:2], *map(instant, report[2:4]), *report[4:]) for report in reports
    ] * 2


def make_app_session_rows() -> list[tuple]:
    sessions = [
        (1, "b", "03-01 10:20:00.000001", "03-01 10:40"),
        (1, None, "03-01 10:00", "03-02 10:00"),
        (1, "a", "03-05 10:00", "03-06 10:00:00.000001"),
        (2, "é", "03-12 09:50", "03-12 10:10"),
        (2, "z", "03-12 09:50", "03-12 10:10"),
        (2, "", "03-12 11:00", "03-12 11:00"),
        (BIG_ID, "a", "03-26 02:30", "03-26 03:45"),
        (9, "a", "03-01 10:00", None),
    ]
    indexed_sessions = enumerate(sessions, start=1)
    return [
        (-i, subject_id, app, instant(start), end and instant(end))
        for i, (subject_id, app, start, end) in indexed_sessions
    ] * 2
