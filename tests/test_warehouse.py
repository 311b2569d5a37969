"""Tests for landing, incremental fact loads, failure recovery and corrections. Malformed payloads are synthetic."""

import csv
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pulsehouse.plans import landing
from pulsehouse.plans.corrections import backfill_days, merge_reloads, read_current_fact
from pulsehouse.plans.export import export_hourly_activity
from pulsehouse.plans.landing import (
    IncompleteLandingError,
    RejectedPayloadError,
    compact_payloads,
    land_payloads,
)
from pulsehouse.plans.purge import purge_trial_data
from pulsehouse.plans.warehouse import Warehouse
from pulsehouse.plans.wearable import resolve_load_date, load_facts_incrementally
from pulsehouse.sources.inputs import PAYLOADS, RAW_DOCUMENTS_FORMAT, SUBJECTS
from pulsehouse.sources.journal import RunJournal
from pulsehouse.sources.tables import IncompleteTableError, Table
from pulsehouse.staging.facts import ACTIVITY_FACTS, SLEEP_SUMMARY, STEPS, FactRules
from pulsehouse.staging.views import STAGING_VIEWS
from tests.builders import (
    make_activity_payload,
    parse_day,
    make_source_df,
    instant,
    make_sleep_log,
    make_sleep_payload,
    make_payload,
    collect_sorted_rows,
    parse_local_time,
)
from tests.comparing import assert_same_rows

VALID_PAYLOAD = make_activity_payload("steps", "03-01", [("10:00", 1)], "03-02 20:30")
REJECTED_PAYLOADS = [
    make_payload("floors", "03-01", "{}", "03-02 20:30"),
    make_payload("sleep", "03-01", "", "03-02 20:30"),
]


def load(warehouse, payloads, facts=(STEPS,), **options):
    land_payloads(make_source_df(warehouse.spark, PAYLOADS, payloads), warehouse)
    load_facts_incrementally(warehouse, facts, **options)


def read_stored_steps(warehouse):
    return [steps for _, _, steps in collect_sorted_rows(warehouse.read_fact(STEPS))]


def list_data_files(path):
    return set(Path(path).rglob("*.parquet"))


def test_load_date_defaults_to_yesterday_in_study_timezone():
    assert resolve_load_date(instant("03-02 07:59")) == parse_day("02-28")
    assert resolve_load_date(instant("03-02 08:00")) == parse_day("03-01")
    assert resolve_load_date(
        instant("03-02 08:00"), manual_date=parse_day("01-05")
    ) == parse_day("01-05")
    with pytest.raises(ValueError, match="time zone"):
        resolve_load_date(parse_local_time("03-02 08:00"))


def test_landing_preserves_bodies_and_is_idempotent(spark, warehouse):
    body = '\r\n{"note": "wearer\'s band №1 🙂"}\t'
    payloads_df = make_source_df(
        spark,
        PAYLOADS,
        [make_payload("steps", "03-01", body, "03-02 20:30"), *REJECTED_PAYLOADS] * 2,
    )
    land_payloads(payloads_df, warehouse)
    files = list_data_files(warehouse.root)
    land_payloads(payloads_df, warehouse)
    assert list_data_files(warehouse.root) == files
    assert collect_sorted_rows(warehouse.landing.read(), "load_json", "copies") == [
        (body, 2)
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "reason", "load_json") == [
        ("bad_json", ""),
        ("unknown_type", "{}"),
    ]


def test_strict_landing_fails_before_writing(spark, warehouse):
    with pytest.raises(RejectedPayloadError):
        land_payloads(
            make_source_df(spark, PAYLOADS, [VALID_PAYLOAD, *REJECTED_PAYLOADS]),
            warehouse,
            strict=True,
        )
    assert not list_data_files(warehouse.root)


def test_landing_fails_on_conflicting_bodies_for_same_key(spark, warehouse):
    conflicting_payload = make_activity_payload(
        "steps", "03-01", [("10:00", 2)], "03-02 20:30"
    )
    with pytest.raises(SparkRuntimeException, match="Different bodies"):
        land_payloads(
            make_source_df(spark, PAYLOADS, [VALID_PAYLOAD, conflicting_payload]),
            warehouse,
        )


def test_raw_documents_are_ingested_exactly_once(spark, warehouse, tmp_path):
    partition_dir = (
        tmp_path
        / "saved +1/subject_id=5000000001/record_type=steps/record_date=2023-03-01"
    )
    partition_dir.mkdir(parents=True)
    file = partition_dir / "20230302T203000.25Z.json"
    key = (5_000_000_001, "steps", parse_day("03-01"))
    file.write_text('{\n"a": "ä"\n}\n', encoding="utf-8")
    (partition_dir / "20230303T203000Z.json").touch()
    for mtime in (1e9, 2e9):
        os.utime(file, (0, mtime))
        land_payloads(
            PAYLOADS.read(spark, str(tmp_path / "saved +1"), RAW_DOCUMENTS_FORMAT),
            warehouse,
        )
    assert collect_sorted_rows(warehouse.landing.read()) == [
        (*key, instant("03-02 20:30:00.250"), '{\n"a": "ä"\n}\n', 1, 1)
    ]
    assert collect_sorted_rows(warehouse.quarantine.read()) == [
        (*key, instant("03-03 20:30"), "", 1, "bad_json")
    ]

    (partition_dir / "undated.json").write_text("{}")
    with pytest.raises(SparkRuntimeException, match="No fetch time"):
        PAYLOADS.read(spark, str(tmp_path / "saved +1"), RAW_DOCUMENTS_FORMAT).collect()


def test_landing_deduplicates_heavily_repeated_payloads(spark, warehouse, monkeypatch):
    monkeypatch.setattr(landing, "PAYLOADS_PER_FILE", 2)
    other_payloads = [
        make_activity_payload("steps", "03-01", [], subject=subject)
        for subject in (2, 2, 3, 4)
    ]
    for _ in range(2):
        land_payloads(
            make_source_df(spark, PAYLOADS, [VALID_PAYLOAD] * 50 + other_payloads),
            warehouse,
        )
    assert collect_sorted_rows(warehouse.landing.read(), "subject_id", "copies") == [
        (1, 50),
        (2, 2),
        (3, 1),
        (4, 1),
    ]


@pytest.mark.parametrize(
    ("table_exists", "expected"), [(False, [1, 2, 3]), (True, [3])]
)
def test_default_high_water_mark_applies_only_after_initial_load(
    warehouse, table_exists, expected
):
    if table_exists:
        load(warehouse, [])
    pre_cutoff_payload = make_activity_payload(
        "steps", "02-20", [("09:00", 1), ("23:00", 2)]
    )
    load(
        warehouse,
        [pre_cutoff_payload, make_activity_payload("steps", "02-21", [("00:00", 3)])],
    )
    assert read_stored_steps(warehouse) == expected


def test_per_subject_high_water_marks_exclude_late_rows_until_full_refresh(warehouse):
    load(warehouse, [VALID_PAYLOAD])
    samples = [("09:00", 2), ("10:00", 3), ("11:00", 4)]
    reloads = [
        make_activity_payload("steps", "03-01", samples, loaded_at)
        for loaded_at in ("03-03 20:30", "03-04 20:30")
    ]
    load(
        warehouse,
        [*reloads, make_activity_payload("steps", "03-01", [("01:00", 5)], subject=2)],
    )
    assert read_stored_steps(warehouse) == [1, 4, 4, 5]
    load(warehouse, [], full_refresh=True)
    assert read_stored_steps(warehouse) == [2, 2, 1, 3, 3, 4, 4, 5]


def test_sleep_summary_with_null_date_is_stored_only_on_initial_load(warehouse):
    load(warehouse, [make_sleep_payload("03-01", [])], [SLEEP_SUMMARY])
    load(
        warehouse,
        [
            make_sleep_payload("03-02", []),
            make_sleep_payload("03-03", [make_sleep_log(dateOfSleep="2023-03-03")]),
        ],
        [SLEEP_SUMMARY],
    )
    assert collect_sorted_rows(warehouse.read_fact(SLEEP_SUMMARY), "recorded_date") == [
        (None,),
        (parse_day("03-03"),),
    ]


def test_incomplete_landing_blocks_incremental_load(spark, warehouse):
    land_payloads(
        make_source_df(spark, PAYLOADS, [VALID_PAYLOAD]),
        warehouse,
        record_types=["steps"],
    )
    with pytest.raises(IncompleteLandingError):
        load_facts_incrementally(warehouse)
    load(warehouse, [VALID_PAYLOAD])
    assert read_stored_steps(warehouse) == [1]


def test_landing_later_date_does_not_clear_incomplete_landing(spark, warehouse):
    first, second, third = (
        make_activity_payload("steps", f"03-0{n}", [("10:00", n)]) for n in (1, 2, 3)
    )
    load(warehouse, [first])
    land_payloads(
        make_source_df(spark, PAYLOADS, [second]), warehouse, record_types=["sleep"]
    )
    with pytest.raises(IncompleteLandingError, match="2023-03-02"):
        load(warehouse, [third])
    load(warehouse, [second])
    assert read_stored_steps(warehouse) == [1, 2, 3]


def test_next_load_recovers_from_full_refresh_write_failure(warehouse, monkeypatch):
    first, second, third = (
        make_activity_payload("steps", f"03-0{n}", [("10:00", n)]) for n in (1, 2, 3)
    )
    load(warehouse, [first, second])
    original_writer = Table._writer
    failing_filter = F.assert_true(F.col("num_steps") < 0, "lost disk").isNull()
    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="lost disk"
    ):
        patch.setattr(
            Table,
            "_writer",
            lambda self, df: original_writer(self, df.where(failing_filter)),
        )
        load_facts_incrementally(warehouse, [STEPS], full_refresh=True)
    with pytest.raises(IncompleteTableError):
        warehouse.fact_table(STEPS).replace_partitions(
            warehouse.fact_table(STEPS).read()
        )
    load(warehouse, [third])
    assert read_stored_steps(warehouse) == [1, 2, 3]


def test_daily_load_prunes_old_partitions_even_for_inactive_subject(warehouse):
    load(
        warehouse,
        [
            VALID_PAYLOAD,
            *REJECTED_PAYLOADS,
            make_activity_payload("steps", "03-21", [("10:00", 2)], subject=2),
        ],
    )
    old_file_contents = {
        file: file.read_bytes()
        for file in list_data_files(warehouse.root)
        if "2023-03-2" not in str(file)
    }
    assert len(old_file_contents) == 3
    for file in old_file_contents:
        file.write_bytes(b"corrupted on purpose")
    load(
        warehouse,
        [
            make_activity_payload(
                "steps", "03-21", [("10:00", 3), ("11:00", 4)], "03-23 00:00", subject
            )
            for subject in (1, 2)
        ],
    )
    for file, content in old_file_contents.items():
        file.write_bytes(content)
    assert read_stored_steps(warehouse) == [1, 3, 4, 2, 4]


def test_retry_after_crash_between_fact_write_and_journal_entry_adds_no_duplicates(
    spark, warehouse, monkeypatch
):
    original_record = RunJournal.record

    def fail_on_steps_fact(journal, step, run):
        if step == STEPS.name:
            raise ConnectionError
        original_record(journal, step, run)

    for payload in (
        VALID_PAYLOAD,
        make_activity_payload("steps", "03-02", [("10:00", 2)], "03-03 20:30"),
    ):
        land_payloads(make_source_df(spark, PAYLOADS, [payload]), warehouse)
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(RunJournal, "record", fail_on_steps_fact)
            load_facts_incrementally(warehouse, [STEPS])
        load_facts_incrementally(warehouse, [STEPS])
    assert read_stored_steps(warehouse) == [1, 2]


def test_failed_strict_refresh_leaves_fact_table_unchanged(warehouse):
    load(
        warehouse,
        [make_activity_payload("steps", "03-01", [("10:00", 1), ("10:01", 3.5)])],
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable int: 3.5"):
        load_facts_incrementally(
            replace(warehouse, rules=FactRules(strict=True)), [STEPS], full_refresh=True
        )
    assert read_stored_steps(warehouse) == [1]


def test_backfill_overwrites_only_its_date_range_and_can_empty_a_partition(
    spark, warehouse
):
    payloads = [
        make_activity_payload("steps", record_date, [("23:30", 1)])
        for record_date in ("02-22", "02-28", "03-01", "03-02", "03-08")
    ]
    load(warehouse, payloads, ACTIVITY_FACTS)
    unaffected_files = list_data_files(
        f"{warehouse.fact_table(STEPS).path}/week=2023-02-20"
    )
    corrections = [
        make_activity_payload("steps", "02-28", [("10:00", 9)], "03-20 10:00"),
        make_activity_payload(
            "steps", "03-01", [("10:00", 2), ("11:00", 3)], "03-20 11:00"
        ),
        make_activity_payload("steps", "03-08", [], "03-20 12:00"),
    ]
    land_payloads(make_source_df(spark, PAYLOADS, corrections), warehouse)
    for _ in range(2):
        backfill_days(warehouse, parse_day("03-01"), parse_day("03-08"))
        assert read_stored_steps(warehouse) == [1, 1, 2, 3, 1]
    assert unaffected_files and unaffected_files <= list_data_files(warehouse.root)


def test_empty_reload_deletes_day_and_stale_load_does_not_restore_it(spark, warehouse):
    def merge_and_read_steps(payload):
        merge_reloads(make_source_df(spark, PAYLOADS, [payload]), warehouse, [STEPS])
        return collect_sorted_rows(read_current_fact(warehouse, STEPS), "num_steps")

    assert (
        merge_and_read_steps(VALID_PAYLOAD)
        == merge_and_read_steps(VALID_PAYLOAD)
        == [(1,)]
    )
    assert (
        merge_and_read_steps(make_activity_payload("steps", "03-01", [], "03-05 20:30"))
        == []
    )
    assert (
        merge_and_read_steps(
            make_activity_payload("steps", "03-01", [("10:00", 2)], "03-04 20:30")
        )
        == []
    )


def test_recompacting_in_place_preserves_payloads(spark, warehouse):
    older_payload = make_activity_payload("steps", "03-01", [], "03-01 12:00")
    compact_payloads(
        make_source_df(
            spark,
            PAYLOADS,
            [older_payload, VALID_PAYLOAD, VALID_PAYLOAD, *REJECTED_PAYLOADS],
        ),
        warehouse,
    )
    compact_payloads(warehouse.compacted_landing.read(), warehouse)
    assert collect_sorted_rows(warehouse.compacted_landing.read()) == [
        (*VALID_PAYLOAD, 1, 1)
    ]


def test_warehouse_layers_are_queryable_with_sql(spark, warehouse):
    for payload in (
        VALID_PAYLOAD,
        make_activity_payload("steps", "03-20", [("10:00", 2)]),
    ):
        load(warehouse.create(), [payload])
        warehouse.register_in_catalog("trial_")
    warehouse.register_views()
    assert spark.sql("SELECT sum(num_steps) FROM trial_prod.steps").first()[0] == 3
    assert spark.sql("SELECT sum(num_steps) FROM stg_steps").first()[0] == 3
    assert (
        spark.table("trial_landing.payloads")
        .where("record_date = '2023-03-20'")
        .count()
        == 1
    )
    assert spark.table("trial_prod.survey_responses").isEmpty()


def test_catalog_views_include_new_payloads_across_sessions_and_match_temp_views(
    spark, warehouse, odd_study
):
    warehouse.define_catalog_views("kept_")
    Warehouse(spark, f"{warehouse.root}-other").define_catalog_views("other_")
    land_payloads(PAYLOADS.load(spark, odd_study), warehouse)
    warehouse.register_views()
    new_session = spark.newSession()
    assert new_session.table("other_staging.stg_steps").isEmpty()
    for name in STAGING_VIEWS:
        assert_same_rows(
            new_session.table(f"kept_staging.{name}").toArrow(),
            spark.table(name).toArrow(),
        )


def test_purge_physically_deletes_trial_rows_and_preserves_unaffected_files(
    spark, warehouse
):
    payloads = [
        make_activity_payload("steps", record_date, [("23:30", 1)], subject=subject)
        for record_date in ("02-14", "02-20", "02-21", "03-01")
        for subject in (1, 2)
    ]
    load(warehouse, payloads)
    subjects_df = make_source_df(
        spark, SUBJECTS, [(2, None, None, parse_day("02-22"), None)]
    )
    unaffected_files = list_data_files(
        f"{warehouse.fact_table(STEPS).path}/week=2023-02-27"
    )
    expected_audit_rows = [(1, 2, 2, parse_day("02-21")), (2, 3, 1, parse_day("03-01"))]
    assert collect_sorted_rows(
        purge_trial_data(warehouse, subjects_df, parse_day("02-21"))
    ) == [
        (table_name, *row)
        for table_name in ("landing", "steps")
        for row in expected_audit_rows
    ]
    files = list_data_files(warehouse.root)
    assert unaffected_files <= files
    assert sum(pq.read_metadata(file).num_rows for file in files) == 6
    assert set(
        collect_sorted_rows(
            purge_trial_data(warehouse, subjects_df, parse_day("02-21")), "rows_deleted"
        )
    ) == {(0,)}
    assert list_data_files(warehouse.root) == files


def test_export_is_sorted_and_overwrites_only_previous_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    export_hourly_activity(
        make_source_df(
            spark, PAYLOADS, [make_activity_payload("steps", "02-01", [("10:00", 9)])]
        ),
        str(tmp_path),
    )
    payloads = [
        make_activity_payload(
            "sedentary", "03-12", [("09:00", 0), ("01:00", 1)], subject=subject
        )
        for subject in (10, 9)
    ]
    export_hourly_activity(make_source_df(spark, PAYLOADS, payloads), str(tmp_path))
    rows = [
        row
        for file in sorted(tmp_path.rglob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [
        (
            row["subject_id"],
            row["recorded_time"],
            row["minutes_sedentary"],
            row["num_steps"],
        )
        for row in rows
    ] == [
        (subject, f"2023-03-12 {hour}:00:00", f"{minutes}.{'0' * 18}", "")
        for subject in ("9", "10")
        for hour, minutes in (("02", 1), ("10", 0))
    ]
    assert (tmp_path / "notes.txt").exists()


def test_restarted_landing_skips_bodies_dated_before_first_new_payload(
    spark, warehouse
):
    record_dates = ["03-01", "03-02", "03-03"]
    first, missing, last = (
        make_activity_payload("steps", record_date, [("10:00", 5)])
        for record_date in record_dates
    )
    land_payloads(make_source_df(spark, PAYLOADS, [first, last]), warehouse)
    make_source_df(spark, PAYLOADS, [first, missing, last]).write.parquet(
        f"{warehouse.root}-input"
    )
    body_or_error = F.when(
        F.col("record_date") > parse_day("03-01"), F.col("load_json")
    ).otherwise(F.raise_error("Read again"))
    land_payloads(
        PAYLOADS.read(spark, f"{warehouse.root}-input").withColumn(
            "load_json", body_or_error
        ),
        warehouse,
    )
    assert collect_sorted_rows(warehouse.landing.read(), "record_date", "copies") == [
        (parse_day(record_date), 1) for record_date in record_dates
    ]
