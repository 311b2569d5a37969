"""Streams give the same tables whatever the order of arrival, and a replayed batch adds nothing."""

import json
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulsehouse.queries import sql
from pulsehouse.sources.inputs import (
    LISTINGS,
    LOAD_RUNS,
    PAYLOADS,
    RAW_DOCUMENTS_FORMAT,
)
from pulsehouse.staging.facts import STEPS
from pulsehouse.streaming import loads
from pulsehouse.streaming.days import DailyTotals, DayCompleteness, SleepAndMood
from pulsehouse.streaming.monitors import CatchUpBursts, LoadMonitor
from tests.builders import (
    make_activity_payload,
    make_activity_body,
    write_parquet_file,
    make_source_df,
    instant,
    make_listing,
    make_response,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows

SQL_STATEMENT_NAMES = {
    DailyTotals: "stream_current_daily_totals",
    DayCompleteness: "stream_day_completeness",
    SleepAndMood: "stream_sleep_mood_join",
    LoadMonitor: "stream_load_monitor",
    CatchUpBursts: "stream_catchup_bursts",
}


@pytest.fixture(scope="module")
def shuffled_results(spark, odd_study, tmp_path_factory):
    """Each live table after its rows came in random order: some twice, an empty batch between, the last alone."""
    root = tmp_path_factory.mktemp("live")

    def run(kind):
        folder = root / kind.__name__
        table = kind(spark, str(folder / "table"))
        rows = {
            s: [
                tuple(r.values())
                for r in pq.read_table(s.path_in(odd_study)).to_pylist()
            ]
            for s in table.inputs
        }
        for source_rows in rows.values():
            random.Random(7).shuffle(source_rows)
        for part in (slice(1, None, 2), slice(0), slice(2, None), slice(1)):
            for source in table.inputs:
                write_parquet_file(folder / source.name, source, rows[source][part])
            streams = [
                source.stream(spark, str(folder / source.name))
                for source in table.inputs
            ]
            table.start(*streams).awaitTermination()
        return table.read().toArrow()

    with ThreadPoolExecutor() as pool:
        return {kind: pool.submit(run, kind) for kind in SQL_STATEMENT_NAMES}


@pytest.mark.parametrize("kind", SQL_STATEMENT_NAMES)
def test_a_live_table_does_not_depend_on_arrival(kind, shuffled_results, odd_duck):
    assert_same_rows(
        shuffled_results[kind].result(),
        odd_duck.sql(sql.build_statement(SQL_STATEMENT_NAMES[kind])).to_arrow_table(),
    )


def test_a_polling_stream_follows_raw_documents_as_they_arrive(spark, tmp_path):
    folder = tmp_path / "inbox/subject_id=1/record_type=steps/record_date=2023-03-01"
    folder.mkdir(parents=True)

    def arrive(steps, hour):
        unfinished = tmp_path / "reply.json"
        unfinished.write_text(
            json.dumps(make_activity_body("steps", "03-01", [("10:00", steps)]))
        )
        unfinished.rename(folder / f"20230302T{hour}0000Z.json")

    arrive(5, hour=10)
    totals = DailyTotals(spark, str(tmp_path / "live"))
    query = totals.start(
        PAYLOADS.stream(spark, str(tmp_path / "inbox"), RAW_DOCUMENTS_FORMAT),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(totals.read(), "total") == [(5,)]
        arrive(3, hour=11)
        query.processAllAvailable()
        assert collect_sorted_rows(totals.read(), "total") == [(3,)]
    finally:
        query.stop()


def test_a_batch_of_runs_rewrites_only_its_week_and_still_extends_a_burst_from_the_last(
    spark, tmp_path
):
    table = CatchUpBursts(spark, str(tmp_path))
    times = ["03-01 10:00", "03-01 10:10", "03-05 23:55", "03-06 00:05", "03-06 00:16"]
    runs = [(number, 1, instant(time), None) for number, time in enumerate(times)]
    table.merge(table.digest(make_source_df(spark, LOAD_RUNS, runs[:3])))
    files = set(tmp_path.rglob("*.parquet"))
    table.merge(table.digest(make_source_df(spark, LOAD_RUNS, runs[3:])))
    assert files <= set(tmp_path.rglob("*.parquet"))
    assert collect_sorted_rows(table.read(), "burst_start", "runs") == [
        (instant(times[0]), 2),
        (instant(times[2]), 2),
    ]


def run_with_replayed_batch(monkeypatch, job_name, start):
    """Let the batch job finish and then fail the batch, so that the restart is handed it again."""
    job = getattr(loads, job_name)

    def finish_then_fail(*args, **kwargs):
        job(*args, **kwargs)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ConnectionError"
    ):
        patch.setattr(loads, job_name, finish_then_fail)
        start().awaitTermination()
    restarted = start()
    restarted.awaitTermination()
    assert restarted.recentProgress[0].batchId == 0


def test_a_replayed_delivery_of_payloads_adds_nothing(
    spark, warehouse, tmp_path, monkeypatch
):
    write_parquet_file(
        tmp_path / "inbox",
        PAYLOADS,
        [make_activity_payload("steps", "02-14", [("10:00", 1)])],
    )
    payloads = PAYLOADS.stream(spark, str(tmp_path / "inbox"))
    run_with_replayed_batch(
        monkeypatch,
        "load_payloads",
        lambda: loads.stream_wearable(payloads, warehouse, str(tmp_path / "progress")),
    )
    assert warehouse.landing.read().count() == 1
    assert collect_sorted_rows(warehouse.read_fact(STEPS), "num_steps") == [(1,)]


def test_a_replayed_listing_adds_nothing_even_if_a_response_postdates_it(
    spark, warehouse, tmp_path, monkeypatch
):
    write_parquet_file(
        tmp_path / "inbox",
        LISTINGS,
        [
            make_listing(
                "03-01 20:40",
                [make_response("03-01 16:00"), make_response("03-01 21:00")],
            )
        ],
    )
    listings = LISTINGS.stream(spark, str(tmp_path / "inbox"))
    run_with_replayed_batch(
        monkeypatch,
        "load_listings",
        lambda: loads.stream_questionnaire(listings, warehouse, f"{tmp_path}/progress"),
    )
    assert warehouse.responses.read().count() == 2
