"""End-to-end tests of the CLI commands, from input files to output tables."""

import json

import pytest

from pulsehouse.cli import main
from pulsehouse.plans.landing import RejectedPayloadError
from pulsehouse.sources.inputs import (
    APP_SESSIONS,
    LOAD_RUNS,
    PAYLOADS,
    SUBJECTS,
    WEATHER,
)
from pulsehouse.staging.facts import STEPS
from pulsehouse.streaming.monitors import CatchUpBursts
from tests.builders import (
    make_activity_payload,
    parse_day,
    write_parquet_file,
    instant,
    make_payload,
    collect_sorted_rows,
    table,
)


def run(*args):
    main([str(arg) for arg in args])


@pytest.mark.parametrize("option", ["--strict", "--strict-landing"])
def test_strict_daily_load_fails_on_unknown_record_type(warehouse, tmp_path, option):
    write_parquet_file(
        tmp_path / "saved",
        PAYLOADS,
        [
            make_activity_payload("steps", "03-01", []),
            *[make_payload("floors", "03-01", "{}", "03-02")] * 2,
        ],
    )
    with pytest.raises(RejectedPayloadError, match="'unknown_type': 1"):
        run(
            "load-wearable",
            "--input",
            tmp_path / "saved",
            "--warehouse",
            warehouse.root,
            "--date",
            "2023-03-01",
            option,
        )
    assert not warehouse.fact_table(STEPS).exists()


def test_weather_screen_time_and_purge_commands(spark, warehouse, tmp_path):
    event_time = instant("03-01 20:00")
    common_args = ["--warehouse", warehouse.root, "--subjects", tmp_path / "subjects"]
    write_parquet_file(
        tmp_path / "weather",
        WEATHER,
        [(1, "Europe/Oslo", event_time, event_time, -3.0, 0.5, 1.0)],
    )
    write_parquet_file(
        tmp_path / "sessions",
        APP_SESSIONS,
        [(n, n, "video", event_time, instant("03-01 20:30")) for n in (1, 2)],
    )
    write_parquet_file(
        tmp_path / "subjects", SUBJECTS, [(2, None, None, parse_day("03-02"), None)]
    )
    run(
        "load-weather",
        "--input",
        tmp_path / "weather",
        "--warehouse",
        warehouse.create().root,
    )
    run("build-screen-time", "--input", tmp_path / "sessions", *common_args)
    run("purge-trial", "2023-02-21", *common_args, "--output", tmp_path / "account")
    assert collect_sorted_rows(warehouse.daily_weather.read()) == [
        ("Europe/Oslo", parse_day("03-01"), 1, 1, -3, 0.5, 1)
    ]
    assert collect_sorted_rows(
        warehouse.screen_time.read(), "subject_id", "screen_minutes"
    ) == [(1, 30)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "account")), "subject_id", "rows_deleted"
    ) == [(1, 0), (2, 1)]


def test_stream_table_command(spark, tmp_path):
    write_parquet_file(
        tmp_path / "runs",
        LOAD_RUNS,
        [(i, 1, instant(f"03-01 20:3{i}"), None) for i in range(3)],
    )
    run(
        "stream-table",
        "catch-up-bursts",
        "--inputs",
        tmp_path / "runs",
        "--output",
        tmp_path / "live",
    )
    assert collect_sorted_rows(
        CatchUpBursts(spark, str(tmp_path / "live")).read(), "runs"
    ) == [(3,)]


def test_query_command(spark, odd_study, tmp_path):
    run("query", "landing_gaps", "--data", odd_study, "--output", tmp_path / "gaps")
    assert not spark.read.parquet(str(tmp_path / "gaps")).isEmpty()


def test_invalid_date_fails_argument_parsing(capsys):
    with pytest.raises(SystemExit):
        run(
            "load-wearable",
            "--input",
            "in",
            "--warehouse",
            "out",
            "--date",
            "2023-02-30",
        )
    assert "2023-02-30" in capsys.readouterr().err


def test_missing_warehouse_fails_without_writing_output(spark, tmp_path):
    with pytest.raises(SystemExit, match="Nothing has been landed"):
        run("export", "--warehouse", tmp_path / "typo", "--output", tmp_path / "export")
    with pytest.raises(FileNotFoundError, match="Build these facts"):
        run("backfill", "--warehouse", tmp_path / "typo", "2023-03-01", "2023-03-01")
    assert not list(tmp_path.iterdir())
