"""Wearable data load: land the payloads, then incrementally load the seven fact tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsehouse.operators.marks import high_water_marks, past_mark
from pulsehouse.plans.landing import land_payloads, get_last_finished_run
from pulsehouse.plans.warehouse import Warehouse
from pulsehouse.session import materialize, run_concurrently
from pulsehouse.settings import STUDY_ZONE
from pulsehouse.sources.inputs import PAYLOADS
from pulsehouse.staging.facts import FACTS, Fact


def run_daily_load(
    input_dir: str,
    warehouse: Warehouse,
    now: datetime | None = None,
    manual_date: date | None = None,
    file_format: str = "parquet",
    strict: bool = False,
) -> date:
    """Load one day of payloads from `input_dir` and return the load date; see `resolve_load_date`."""
    load_date = resolve_load_date(now, manual_date)
    payloads = PAYLOADS.read(warehouse.spark, input_dir, file_format)
    # Landing reads its input several times, so materialize it to avoid rescanning the whole archive.
    load_payloads(
        materialize(payloads.where(F.col("record_date") == load_date)),
        warehouse,
        strict=strict,
    )
    return load_date


def resolve_load_date(
    now: datetime | None = None, manual_date: date | None = None, zone: str = STUDY_ZONE
) -> date:
    """Return `manual_date` if given, otherwise the day before `now` in time zone `zone`."""
    if manual_date is not None:
        return manual_date
    if now is not None and now.tzinfo is None:
        raise ValueError("The clock needs a time zone")
    return (now or datetime.now(timezone.utc)).astimezone(
        ZoneInfo(zone)
    ).date() - timedelta(days=1)


def load_payloads(
    payloads: DataFrame,
    warehouse: Warehouse,
    full_refresh: bool = False,
    strict: bool = False,
) -> None:
    """Land `payloads` and update all fact tables. Safe to retry after any failure.

    With `strict`, an unknown record type or a malformed body fails the load without changing any data.
    """
    land_payloads(payloads, warehouse.create(), strict)
    load_facts_incrementally(warehouse, full_refresh=full_refresh)


def load_facts_incrementally(
    warehouse: Warehouse, facts: Sequence[Fact] = FACTS, full_refresh: bool = False
) -> None:
    """Append the rows above each subject's high-water mark to each fact table.

    An initial load or full refresh writes every row. High-water marks never decrease, so an already processed
    payload cannot add rows, and later runs parse only newly landed payloads. A run that fails before it is
    recorded in the journal is reprocessed, which the high-water marks make idempotent.
    A fact table whose refresh was interrupted mid-write is rebuilt from all landing runs.
    """
    latest_run = get_last_finished_run(warehouse)

    def get_last_processed_run(fact: Fact) -> int | None:
        table = warehouse.fact_table(fact)
        is_incremental = not full_refresh and table.exists() and table.is_complete()
        return warehouse.journal.last_run(fact.name) if is_incremental else None

    last_runs = {fact: get_last_processed_run(fact) for fact in facts}
    pending = [fact for fact in facts if last_runs[fact] != latest_run]
    payloads_after_run = {
        run: warehouse.landing.read_partitions(range((run or 0) + 1, latest_run + 1))
        for run in {last_runs[f] for f in pending}
    }

    def load_fact(fact: Fact) -> None:
        staged = fact.stage(
            payloads_after_run[last_runs[fact]], warehouse.landing_rules
        )
        if last_runs[fact] is None:
            replace_fact(staged, warehouse, fact)
        else:
            append_to_fact(staged, warehouse, fact)
        warehouse.journal.record(fact.name, latest_run)

    run_concurrently(warehouse.spark, load_fact, pending)


def replace_fact(staged: DataFrame, warehouse: Warehouse, fact: Fact) -> None:
    """Overwrite a fact table with `staged`."""
    warehouse.fact_table(fact).overwrite(to_fact_schema(staged, fact))


def append_to_fact(staged: DataFrame, warehouse: Warehouse, fact: Fact) -> None:
    """Append the staged rows strictly above their subject's high-water mark. Existing rows are never modified.

    An existing row can only exclude staged rows with the same or an earlier cursor, so partitions before the
    first staged week are pruned. They are needed only for rows at or before the floor, where the result depends
    on whether the subject has a high-water mark at all.
    """
    table = warehouse.fact_table(fact)
    floor = warehouse.rules.floor
    incoming_df = materialize(to_fact_schema(staged, fact))
    if weeks := table.partitions_of(incoming_df):
        existing_df = (
            table.read_from(min(weeks)) if min(weeks) > floor else table.read()
        )
        table.append(
            past_mark(
                incoming_df,
                high_water_marks(existing_df, fact.cursor),
                fact.cursor,
                F.lit(floor),
            )
        )


def to_fact_schema(
    staged: DataFrame, fact: Fact, backfilled: bool = False
) -> DataFrame:
    """Project staged rows onto the fact table's schema."""
    return staged.select(*fact.columns, F.lit(backfilled).alias("backfilled"))


def compute_fact_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, latest recorded time and value sum per fact and subject."""
    return (
        warehouse.read_all_facts()
        .groupBy("fact", "subject_id")
        .agg(
            F.count("*").alias("row_count"),
            F.max("recorded_time").alias("last_time"),
            F.sum("value").alias("value_sum"),
        )
    )


def audit_fact_totals(warehouse: Warehouse) -> DataFrame:
    """Join `compute_fact_totals` with the landed payload counts per subject and record type, to audit a load."""
    landed_counts = (
        warehouse.landing.read()
        .groupBy("subject_id", "record_type")
        .agg(F.count("*").alias("landed_payloads"))
    )
    record_type_by_fact = F.create_map(
        *[F.lit(value) for fact in FACTS for value in (fact.name, fact.record_type)]
    )
    return (
        compute_fact_totals(warehouse)
        .withColumn("record_type", record_type_by_fact[F.col("fact")])
        .join(landed_counts, ["subject_id", "record_type"], "left")
        .select(
            "fact",
            "subject_id",
            "landed_payloads",
            "row_count",
            "last_time",
            "value_sum",
        )
        .fillna(0, "landed_payloads")
    )
