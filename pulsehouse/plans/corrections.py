"""Apply late-arriving and corrected data that the fact tables' high-water mark would otherwise skip.

These jobs rewrite only the affected partitions.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.clock import week_start
from pulsehouse.operators.joins import union_all
from pulsehouse.plans.warehouse import Warehouse
from pulsehouse.plans.wearable import to_fact_schema
from pulsehouse.session import run_concurrently
from pulsehouse.sources.payloads import Loads, ParsedPayloads
from pulsehouse.sources.tables import collect_distinct_values
from pulsehouse.staging.facts import ACTIVITY_FACTS, HOURLY_FACTS, Fact, stage_facts

_DAY_KEY = ["subject_id", "record_date"]


def backfill_days(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    payloads: DataFrame | None = None,
) -> None:
    """Replace the stored hourly rows in an inclusive date range with those from the current payloads.

    `payloads` defaults to the landing layer. A subject-day with no usable payload keeps its existing
    rows; if its current payload is empty, its rows are deleted.
    """
    if last_day < first_day:
        raise ValueError(
            f"The range ends on {last_day}, before it starts on {first_day}"
        )
    if missing := [
        fact.name for fact in ACTIVITY_FACTS if not warehouse.fact_table(fact).exists()
    ]:
        raise FileNotFoundError(
            f"Build these facts in {warehouse.root} before backfilling them: {missing}"
        )
    source = warehouse.landing.read() if payloads is None else payloads
    in_range = source.where(F.col("record_date").between(first_day, last_day))
    staged = _stage_current(in_range, warehouse, ACTIVITY_FACTS)

    def backfill_fact(fact: Fact) -> None:
        table = warehouse.fact_table(fact)
        incoming = staged[fact]
        weeks = collect_distinct_values(incoming, week_start(F.col("record_date")))
        existing = table.read_partitions(weeks).withColumn(
            "record_date", F.expr(fact.day_sql)
        )
        unaffected = existing.join(
            incoming.select(*_DAY_KEY).distinct(), _DAY_KEY, "left_anti"
        ).drop("record_date")
        merged = unaffected.unionByName(
            to_fact_schema(incoming.dropna(subset=fact.cursor), fact, backfilled=True)
        )
        table.replace_partitions(merged, emptying=weeks)

    run_concurrently(warehouse.spark, backfill_fact, ACTIVITY_FACTS)


def find_stale_days(
    warehouse: Warehouse, payloads: DataFrame | ParsedPayloads | None = None
) -> DataFrame:
    """Return the subject-days in the activity facts that `backfill_days` would change.

    `problem` is 'missing' if no rows are stored, 'repeated' if the correct rows are stored with duplicates,
    and 'outdated' otherwise. `payloads` may be the output of `precompute_fact_rows` for the activity facts.
    """
    staged = _stage_current(
        warehouse.landing.read() if payloads is None else payloads,
        warehouse,
        ACTIVITY_FACTS,
    )

    def count_occurrences(fact: Fact) -> DataFrame:
        """Count the stored and expected occurrences of each distinct row."""
        existing = warehouse.read_fact(fact).withColumn(
            "record_date", F.expr(fact.day_sql)
        )
        is_staged = F.col("load_timestamp").isNotNull()
        return (
            union_all([existing, staged[fact]])
            .groupBy("record_date", *fact.columns)
            .agg(
                F.count_if(~is_staged).alias("stored"),
                F.count_if(is_staged & F.col(fact.cursor).isNotNull()).alias("wanted"),
                F.bool_or(is_staged).alias("has_payload"),
            )
            .select(
                F.lit(fact.name).alias("fact"),
                *_DAY_KEY,
                "stored",
                "wanted",
                "has_payload",
            )
        )

    stored_count = F.col("stored")
    expected_count = F.col("wanted")
    distinct_rows_match = F.bool_and((stored_count > 0) == (expected_count > 0))
    return (
        union_all(map(count_occurrences, ACTIVITY_FACTS))
        .groupBy("fact", *_DAY_KEY)
        .agg(
            F.sum(stored_count).alias("stored_rows"),
            F.sum(expected_count).alias("current_rows"),
            F.when(F.sum(stored_count) == 0, "missing")
            .when(distinct_rows_match, "repeated")
            .otherwise("outdated")
            .alias("problem"),
            (
                F.bool_or("has_payload") & F.bool_or(stored_count != expected_count)
            ).alias("is_stale"),
        )
        .where("is_stale")
        .drop("is_stale")
    )


def merge_reloads(
    payloads: DataFrame, warehouse: Warehouse, facts: Sequence[Fact] = HOURLY_FACTS
) -> None:
    """Upsert a batch into the current-state hourly fact tables. The merge is idempotent and order-independent.

    A day whose latest load is empty keeps one tombstone row with a null time. The tombstone records that
    load, so a late-arriving older load cannot restore the deleted rows.
    """
    staged = _stage_current(payloads, warehouse, facts)
    newest_first = Window.partitionBy(*_DAY_KEY).orderBy(
        F.desc("load_timestamp"), "incoming"
    )

    def merge_fact(fact: Fact) -> None:
        table = warehouse.current_fact_table(fact)
        incoming = staged[fact].withColumn("incoming", F.lit(True))
        candidates = union_all(
            [table.read_partitions(table.partitions_of(incoming)), incoming]
        )
        table.replace_partitions(
            candidates.withColumn("place", F.rank().over(newest_first)).where(
                "place = 1"
            )
        )

    run_concurrently(warehouse.spark, merge_fact, facts)


def read_current_fact(warehouse: Warehouse, fact: Fact) -> DataFrame:
    """Read the non-tombstone rows maintained by `merge_reloads`, with their payload's date and load timestamp."""
    return (
        warehouse.current_fact_table(fact).read().where(F.col(fact.cursor).isNotNull())
    )


def _stage_current(
    payloads: DataFrame | ParsedPayloads, warehouse: Warehouse, facts: Sequence[Fact]
) -> dict[Fact, DataFrame]:
    return stage_facts(payloads, facts, replace(warehouse.rules, loads=Loads.CURRENT))
