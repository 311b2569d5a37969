"""Temporary SQL views for inspecting the staging layer between the raw payloads and the fact tables.

These views are session-scoped and support any `FactRules`; see `catalog_views` for the persistent equivalents.
They are not materialized. Unlike the fact tables, they include every load regardless of the high-water mark
and retain its `load_timestamp`.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.functions.leaves import parse_leaf_sql
from pulsehouse.session import run_concurrently
from pulsehouse.staging import sleep
from pulsehouse.staging.facts import ACTIVITY_FACTS, DEFAULT_RULES, Fact, FactRules

# Fact column name -> staging column name, for measures where the two differ.
_STAGING_COLUMN_RENAMES = {
    "total_calories": "sum_calories",
    "distance_in_meters": "distance_meters",
    "minutes_sedentary": "sedentary",
}

_LOAD_CONTRIBUTIONS_SQL = """
    SELECT '{view}' AS view_name, subject_id, load_timestamp, count(*) AS row_count,
           CAST(min({time}) AS timestamp_ntz) AS first_time, CAST(max({time}) AS timestamp_ntz) AS last_time
    FROM {view}
    GROUP BY subject_id, load_timestamp
"""

_SUBJECT_TOTALS_SQL = """
    SELECT '{view}' AS view_name, subject_id, count(DISTINCT load_timestamp) AS loads, count(*) AS row_count,
           CAST(min({time}) AS timestamp_ntz) AS first_time, CAST(max({time}) AS timestamp_ntz) AS last_time,
           sum(CAST({headline} AS double)) AS value_sum
    FROM `{database}`.{view}
    GROUP BY subject_id
"""


class StagingView(NamedTuple):
    """A staging view's event-time column, SQL expression for its primary metric, and builder function."""

    time: str
    headline: str
    build: Callable[[DataFrame, FactRules], DataFrame]


def _build_activity_hours(
    fact: Fact, payloads: DataFrame, rules: FactRules
) -> DataFrame:
    return (
        fact.stage(payloads, rules)
        .select(*fact.columns, "load_timestamp")
        .withColumnsRenamed(_STAGING_COLUMN_RENAMES)
    )


def _build_sleep_timeline(payloads: DataFrame, rules: FactRules) -> DataFrame:
    return sleep.timeline(payloads, rules.loads, rules.logs)


def _build_sleep_hours(payloads: DataFrame, rules: FactRules) -> DataFrame:
    return sleep.aggregate_log_hours(
        payloads, rules.loads, rules.logs, rules.split, rules.bucket_seconds
    )


def _build_sleep_summaries(payloads: DataFrame, rules: FactRules) -> DataFrame:
    return sleep.extract_raw_summaries(payloads, rules.loads, rules.logs)


STAGING_VIEWS = {
    **{
        f"stg_{fact.name}": StagingView(
            fact.cursor,
            _STAGING_COLUMN_RENAMES.get(fact.headline, fact.headline),
            partial(_build_activity_hours, fact),
        )
        for fact in ACTIVITY_FACTS
    },
    "stg_sleep": StagingView(
        "start_time", "CAST(end_time - start_time AS bigint)", _build_sleep_timeline
    ),
    "int_sleep": StagingView(
        "recorded_time",
        "(level_light + level_rem + level_deep) / 60",
        _build_sleep_hours,
    ),
    "stg_sleep_daily_summary": StagingView(
        "dateOfSleep",
        parse_leaf_sql("minutesAsleep", "smallint"),
        _build_sleep_summaries,
    ),
}


def register_staging_views(
    payloads: DataFrame, rules: FactRules = DEFAULT_RULES
) -> None:
    """Register the eight staging views as temporary views in the Spark session of `payloads`."""

    def register_view(name: str) -> None:
        STAGING_VIEWS[name].build(payloads, rules).createOrReplaceTempView(name)

    run_concurrently(payloads.sparkSession, register_view, STAGING_VIEWS)


def summarize_load_contributions(spark: SparkSession) -> DataFrame:
    """Return the row count and time range that each load contributes to each registered view."""
    return spark.sql(
        "UNION ALL".join(
            _LOAD_CONTRIBUTIONS_SQL.format(view=name, time=view.time)
            for name, view in STAGING_VIEWS.items()
        )
    )


def compute_subject_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return the load count, row count, time range and primary metric sum per view and subject in a staging database."""
    queries = (
        _SUBJECT_TOTALS_SQL.format(database=database, view=name, **view._asdict())
        for name, view in STAGING_VIEWS.items()
    )
    return spark.sql("UNION ALL".join(queries))
