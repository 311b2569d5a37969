"""Test that the daily load scans the archive for the target date only once."""

import pyarrow.parquet as pq

from pulsehouse.plans import wearable
from pulsehouse.sources.inputs import PAYLOADS
from tests.builders import make_activity_payload, parse_day, table


def test_landing_receives_daily_payloads_without_rescanning_archive(
    warehouse, tmp_path, monkeypatch
):
    archive_path = PAYLOADS.path_in(tmp_path)
    captured_dfs = []
    pq.write_table(
        table(
            PAYLOADS,
            [
                make_activity_payload("steps", day, [])
                for day in ("03-01", "03-01", "03-02")
            ],
        ),
        archive_path,
    )
    monkeypatch.setattr(
        wearable,
        "load_payloads",
        lambda payloads, *_, **__: captured_dfs.append(payloads),
    )
    wearable.run_daily_load(archive_path, warehouse, manual_date=parse_day("03-01"))
    (payloads_df,) = captured_dfs
    assert payloads_df.inputFiles() == []
    assert [row.record_date for row in payloads_df.collect()] == [
        parse_day("03-01")
    ] * 2
