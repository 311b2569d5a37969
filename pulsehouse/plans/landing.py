"""Ingest payloads into the landing layer and compact it."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import struct_of
from pulsehouse.functions.clock import monday_of
from pulsehouse.operators.joins import union_all
from pulsehouse.plans.warehouse import Warehouse
from pulsehouse.session import materialize
from pulsehouse.settings import RECORD_TYPES
from pulsehouse.sources.journal import RunJournal
from pulsehouse.sources.payloads import (
    DAY_KEY,
    PAYLOAD_KEY,
    Loads,
    validate_payloads,
    filter_record_types,
    parse_bodies,
)

PAYLOADS_PER_FILE = 10_000
MAX_HOT_KEYS = 10_000

_STARTED_STEP = "landing_started"
_FINISHED_STEP = "landing_finished"


class RejectedPayloadError(ValueError):
    """Raised when a strict load finds an unknown record type or malformed body. `refused` holds counts by reason."""

    def __init__(self, counts_by_reason: dict[str, int], example: dict) -> None:
        super().__init__(
            f"Refused payloads by reason: {counts_by_reason}, such as {example}"
        )
        self.refused = counts_by_reason


class IncompleteLandingError(RuntimeError):
    """Raised when a load stopped before landing all its payloads and no later load has covered its days."""


@dataclass(frozen=True)
class Batch:
    """Metadata for a batch of payloads, computed from their keys without reading the bodies."""

    keys: DataFrame
    days: list[date]
    files: int
    """Number of output files for the largest date and record type combination."""
    floods: DataFrame
    """Hot keys: those with more than `PAYLOADS_PER_FILE` duplicates and over 1 / `MAX_HOT_KEYS` of all rows."""

    @classmethod
    def of(cls, payloads: DataFrame) -> "Batch":
        key_counts = materialize(payloads.groupBy(*PAYLOAD_KEY).count())
        sizes = key_counts.groupBy("record_date", "record_type").agg(
            F.count("*").alias("keys"), F.sum("count").alias("rows")
        )
        days, max_keys, total_rows = sizes.agg(
            F.collect_set("record_date"), F.max("keys"), F.sum("rows")
        ).first()
        hot_keys = key_counts.where(
            F.col("count") > max(PAYLOADS_PER_FILE, (total_rows or 0) / MAX_HOT_KEYS)
        ).drop("count")
        return cls(
            key_counts.drop("count"),
            days,
            (max_keys or 0) // PAYLOADS_PER_FILE + 1,
            hot_keys,
        )

    def may_be_new(self, *existing: DataFrame) -> Column:
        """Return a predicate that drops rows loaded before the earliest payload not in any `existing` table."""
        existing_keys = [
            table.select(*PAYLOAD_KEY, F.lit(True).alias("stored"))
            for table in existing
        ]
        keys = (
            union_all([self.keys, *existing_keys])
            .groupBy(*PAYLOAD_KEY)
            .agg(F.count("stored").alias("stored"))
        )
        load_timestamp = F.col("load_timestamp")
        (first_new_micros,) = (
            keys.where("stored = 0").agg(F.unix_micros(F.min(load_timestamp))).first()
        )
        return load_timestamp.isNull() | (
            load_timestamp >= F.timestamp_micros(F.lit(first_new_micros).cast("bigint"))
        )

    def new_payloads(self, payloads: DataFrame, *existing: DataFrame) -> DataFrame:
        """Return one row per payload not in any `existing` table, with its `copies`, partitioned for the landing table.

        Bodies are shuffled once, to deduplicate, match against existing keys and group rows by output file. Hot
        keys would skew that shuffle, so they skip the repartition and are deduplicated map-side instead.
        """
        key = list(PAYLOAD_KEY)
        file_bucket = F.pmod(F.hash("subject_id", "load_timestamp"), self.files)
        rows = union_all(
            [
                payloads,
                *[
                    table.select(*key, F.lit(True).alias("stored"))
                    for table in existing
                ],
            ]
        )
        rows = rows.withColumn("file", file_bucket)
        non_skewed = rows.join(F.broadcast(self.floods), key, "left_anti").repartition(
            "record_date", "record_type", "file"
        )
        return union_all(
            map(
                _deduplicate_new_payloads,
                [non_skewed, rows.join(F.broadcast(self.floods), key, "left_semi")],
            )
        )


def land_payloads(
    payloads: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    record_types: Sequence[str] = RECORD_TYPES,
) -> None:
    """Idempotently append valid payloads to the landing layer and invalid ones to the quarantine.

    With `strict`, any rejected payload fails the load before anything is written. Landing a subset of
    `record_types` leaves the run unfinished, which blocks incremental fact loads until later calls cover its days.
    """
    if strict and (
        rejections := _count_rejections_by_reason(
            _get_rejected_payloads(payloads)
        ).collect()
    ):
        raise RejectedPayloadError(
            {row.reason: row.payloads for row in rejections},
            rejections[0].example.asDict(),
        )

    batch = Batch.of(payloads)
    run = warehouse.journal.begin(_STARTED_STEP)
    _record_landing_days(warehouse, batch.days, run)
    weeks = set(map(monday_of, batch.days))
    landed = warehouse.landing.read_subpartitions(batch.days)
    if landed.inputFiles():
        # A restart replays stored payloads. Filtering on their keys avoids validating and shuffling their bodies.
        payloads = payloads.where(
            batch.may_be_new(warehouse.quarantine.read_partitions(weeks), landed)
        )
    if not strict:
        quarantined_keys = warehouse.quarantine.read_partitions(weeks).select(
            *PAYLOAD_KEY, F.lit(True).alias("stored")
        )
        warehouse.quarantine.append(
            _deduplicate_new_payloads(
                union_all([_get_rejected_payloads(payloads), quarantined_keys])
            )
        )
    # Any payload not quarantined by now is valid, so there is no need to parse the bodies again.
    accepted = batch.new_payloads(
        filter_record_types(payloads, record_types),
        warehouse.quarantine.read_partitions(weeks),
        landed,
    )
    warehouse.landing.append(
        accepted.withColumn("landing_run", F.lit(run)), laid_out=True
    )
    if set(record_types) >= set(RECORD_TYPES):
        warehouse.journal.record(_FINISHED_STEP, run)


def get_last_finished_run(warehouse: Warehouse) -> int:
    """Return the latest landing run number, or 0 if there is none. Raise if any day's latest run is unfinished.

    Loading the facts in that state could advance a high-water mark past payloads that have not landed yet.
    """
    journal = warehouse.journal
    started = journal.runs(_STARTED_STEP)
    if unfinished := started - journal.runs(_FINISHED_STEP):
        if incomplete_days := sorted(
            str(day)
            for day, run in _get_last_run_per_day(warehouse).items()
            if run in unfinished
        ):
            raise IncompleteLandingError(
                f"Landing did not finish for {', '.join(incomplete_days)}; load these again first"
            )
        for superseded_run in unfinished:
            journal.record(_FINISHED_STEP, superseded_run)
    return max(started, default=0)


def build_landing_manifest(warehouse: Warehouse) -> DataFrame:
    """List every landed or quarantined payload with its status, copy count and the SHA-256 of its stored body."""
    landed = warehouse.landing.read().withColumn("reason", F.lit("landed"))
    return union_all([landed, warehouse.quarantine.read()]).select(
        *PAYLOAD_KEY,
        F.col("reason").alias("status"),
        "copies",
        F.sha2("load_json", 256).alias("body_sha256"),
    )


def compact_payloads(payloads: DataFrame, warehouse: Warehouse) -> None:
    """Store the current payload per subject, record type and day, with counts of usable loads and distinct bodies.

    Only the dates and types present in `payloads` are rewritten, so it must contain all of their loads. The
    latest loads are selected using only keys and body hashes; the bodies are joined back afterwards.
    """
    hashed = payloads.select(
        *PAYLOAD_KEY, "load_json", F.sha2("load_json", 256).alias("body_sha256")
    )
    usable = parse_bodies(hashed, RECORD_TYPES).usable()
    latest_loads = (
        usable.digest(struct_of(body_sha256=F.col("body_sha256")), Loads.EVERY)
        .groupBy(*DAY_KEY)
        .agg(
            F.max("load_timestamp").alias("load_timestamp"),
            F.count("*").alias("usable_loads"),
            F.count_distinct("body_sha256").alias("distinct_bodies"),
        )
    )
    bodies = payloads.select(*PAYLOAD_KEY, "load_json").dropDuplicates(
        list(PAYLOAD_KEY)
    )
    warehouse.compacted_landing.replace_partitions(
        bodies.join(latest_loads.hint("shuffle_hash"), list(PAYLOAD_KEY))
    )


def _get_landing_days_journal(warehouse: Warehouse) -> RunJournal:
    return RunJournal(warehouse.spark, f"{warehouse.journal.path}/landing_days")


def _record_landing_days(warehouse: Warehouse, days: Sequence[date], run: int) -> None:
    """Write one journal entry per range of consecutive days, named `<first day>_<length>`."""
    for _, day_range in groupby(
        enumerate(sorted(days)),
        key=lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0],
    ):
        (_, first_day), *remaining_days = day_range
        _get_landing_days_journal(warehouse).record(
            f"{first_day}_{len(remaining_days) + 1}", run
        )


def _get_last_run_per_day(warehouse: Warehouse) -> dict[date, int]:
    journal = _get_landing_days_journal(warehouse)
    day_runs = []
    for day_range in journal.steps():
        (first_day, length), run = (
            day_range.split("_"),
            journal.last_run(day_range) or 0,
        )
        day_runs += [
            (date.fromisoformat(first_day) + timedelta(days=offset), run)
            for offset in range(int(length))
        ]
    return dict(sorted(day_runs))


def _get_rejected_payloads(payloads: DataFrame) -> DataFrame:
    return validate_payloads(payloads).dropna(subset="reason")


def _count_rejections_by_reason(rejected: DataFrame) -> DataFrame:
    distinct_keys = rejected.select(
        "reason", F.struct(*PAYLOAD_KEY).alias("key")
    ).distinct()
    return distinct_keys.groupBy("reason").agg(
        F.count("*").alias("payloads"), F.min("key").alias("example")
    )


def _deduplicate_new_payloads(rows: DataFrame) -> DataFrame:
    """One row per payload key that no row marks as `stored`, with its `copies`. Different bodies under one key fail."""
    body_hash = F.xxhash64("load_json")
    conflict_error = F.raise_error(
        F.concat_ws(" ", F.lit("Different bodies share the payload key"), *PAYLOAD_KEY)
    )
    deduplicated = rows.groupBy(
        *[name for name in ("file", *PAYLOAD_KEY) if name in rows.columns]
    ).agg(
        *[
            F.any_value(name).alias(name)
            for name in ("load_json", "reason")
            if name in rows.columns
        ],
        (F.min(body_hash) == F.max(body_hash)).alias("agree"),
        F.count("*").alias("copies"),
        F.count("stored").alias("stored"),
    )
    return deduplicated.where("stored = 0").withColumn(
        "copies", F.when(F.col("agree"), F.col("copies")).otherwise(conflict_error)
    )
