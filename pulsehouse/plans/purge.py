"""Delete trial data, recorded before go-live or a subject's enrolment, from a warehouse's tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsehouse.operators.joins import lookup_join, union_all
from pulsehouse.plans.warehouse import Warehouse
from pulsehouse.session import materialize, run_concurrently
from pulsehouse.sources.tables import Table
from pulsehouse.staging.facts import FACTS, HOURLY_FACTS, STEPS

MAX_BROADCAST_ENROLMENTS = 1_000_000


def purge_trial_data(
    warehouse: Warehouse, subjects: DataFrame, go_live: date
) -> DataFrame:
    """Delete rows dated before the later of `go_live` and their subject's `enrolled_on`, and return an audit summary.

    Reports `rows_deleted`, `rows_kept` and the `first_date` kept per `table_name` and `subject_id` that had rows. Rows
    with a null date are kept. Only partitions with trial rows are rewritten, and an interrupted purge is safe to rerun.
    """
    tables = {
        name: entry
        for name, entry in _get_dated_tables(warehouse).items()
        if entry[0].exists()
    }
    enrolments = subjects.where(F.col("enrolled_on") > go_live).select(
        "subject_id", "enrolled_on"
    )
    # AQE would also broadcast a small enrolments table, but only after shuffling every payload body for the join.
    can_broadcast = enrolments.count() <= MAX_BROADCAST_ENROLMENTS

    def join_enrolments(df: DataFrame) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(enrolments), "subject_id", "left")
        return lookup_join(df, enrolments, ["subject_id"])

    def purge_table(name: str) -> DataFrame:
        table = tables[name][0]
        row_date = F.expr(tables[name][1])
        is_trial = (row_date < F.greatest("enrolled_on", F.lit(go_live))).eqNullSafe(
            True
        )
        deleted_counts = table.delete(join_enrolments, is_trial, by="subject_id")
        retained_stats = (
            table.read()
            .groupBy("subject_id")
            .agg(F.count("*").alias("rows_kept"), F.min(row_date).alias("first_date"))
        )
        return (
            deleted_counts.join(retained_stats, "subject_id", "left")
            .fillna(0, "rows_kept")
            .select(F.lit(name).alias("table_name"), "*")
        )

    if not tables:
        raise FileNotFoundError(f"There is no table in {warehouse.root}")
    return union_all(run_concurrently(warehouse.spark, purge_table, tables))


def _get_dated_tables(warehouse: Warehouse) -> dict[str, tuple[Table, str]]:
    """Return every table of dated subject data by name, paired with the SQL expression for a row's date."""
    return {
        "landing": (warehouse.landing, "record_date"),
        "quarantine": (warehouse.quarantine, "record_date"),
        "current_payloads": (warehouse.compacted_landing, "record_date"),
        **{fact.name: (warehouse.fact_table(fact), fact.day_sql) for fact in FACTS},
        **{
            f"current_{fact.name}": (warehouse.current_fact_table(fact), "record_date")
            for fact in HOURLY_FACTS
        },
        "survey_responses": (warehouse.responses, "recorded_date"),
        "merged_responses": (
            warehouse.merged_responses,
            "if(response_id IS NULL, NULL, recorded_date)",
        ),
        "screen_time": (warehouse.screen_time, STEPS.day_sql),
    }
