"""Schemas of the seven fact tables and the logic that derives their rows from payloads."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import optimization_barrier, struct_of
from pulsehouse.functions.clock import HOUR
from pulsehouse.functions.reuse import built_once
from pulsehouse.operators.joins import union_all
from pulsehouse.session import materialize
from pulsehouse.settings import MIN_FACT_DATE, SLEEP, STAGE_LEVELS
from pulsehouse.sources.payloads import (
    PAYLOAD_KEY,
    Loads,
    ParsedPayloads,
    case_by_record_type,
    filter_record_types,
    parse_bodies,
)
from pulsehouse.staging import activity, sleep
from pulsehouse.staging.sleep import Logs, Split


@dataclass(frozen=True)
class FactRules:
    """Configuration for building fact rows. It should not change between full refreshes of a warehouse."""

    loads: Loads = Loads.EVERY
    logs: Logs = Logs.FIRST
    split: Split = Split.ONCE
    bucket_seconds: int = HOUR
    floor: date = MIN_FACT_DATE
    strict: bool = False
    """Fail on a malformed value instead of parsing it as null."""

    @property
    def by_hour(self) -> bool:
        """Whether activity payloads can be parsed per hour rather than per sample."""
        return self.bucket_seconds == HOUR and not self.strict


DEFAULT_RULES = FactRules()


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table definition. The first column after `subject_id` is the cursor for incremental loads."""

    name: str
    record_type: str
    column_types: Mapping[str, str]
    headline: str
    """SQL expression for the primary metric, used as a row's value when facts are unioned."""
    rows: Callable[[FactRules], Column]
    """Builds the array of fact rows for one parsed payload."""
    in_depth: bool = True
    """Whether the rows require parsing the body's samples or sleep stages."""

    @property
    def columns(self) -> list[str]:
        return ["subject_id", *self.column_types]

    @property
    def cursor(self) -> str:
        return self.columns[1]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in {"subject_id": "bigint", **self.column_types}.items()
        )

    @property
    def day_sql(self) -> str:
        """SQL expression for a row's date. An hourly row belongs to the date on which its hour starts."""
        is_daily = self.column_types[self.cursor] == "date"
        return (
            self.cursor
            if is_daily
            else f"CAST({self.cursor} - INTERVAL 1 SECOND AS date)"
        )

    def stage(self, payloads: DataFrame, rules: FactRules = DEFAULT_RULES) -> DataFrame:
        """Return the fact's rows, each prefixed with its payload's key columns."""
        return _parse_for_facts([self], payloads, rules).unnest(
            _get_fact_rows(self, rules), rules.loads
        )


def _make_activity_fact(record_type: str, primary_metric: str) -> Fact:
    measure_types = {
        name: m.sql_type
        for name, m in activity.MEASURES.items()
        if m.record_type == record_type
    }

    def build_rows(rules: FactRules) -> Column:
        if rules.by_hour:
            return activity.hourly_measures(list(measure_types))
        return activity.bucketed_measures(
            list(measure_types), rules.bucket_seconds, rules.strict
        )

    return Fact(
        name=record_type,
        record_type=record_type,
        column_types={"recorded_time": "timestamp_ntz", **measure_types},
        headline=primary_metric,
        rows=build_rows,
    )


STEPS = _make_activity_fact("steps", "num_steps")
CALORIES = _make_activity_fact("calories", "total_calories")
DISTANCE = _make_activity_fact("distance", "distance_in_meters")
SEDENTARY = _make_activity_fact("sedentary", "minutes_sedentary")
HEARTRATE = _make_activity_fact("heartrate", "avg_heartrate")
SLEEP_HOURS = Fact(
    name="sleep",
    record_type=SLEEP,
    column_types={
        "recorded_time": "timestamp_ntz",
        **dict.fromkeys(STAGE_LEVELS, "double"),
    },
    headline="light + rem + deep",
    rows=lambda rules: sleep.aggregate_level_minutes(
        sleep.level_seconds(rules.logs, rules.split, rules.bucket_seconds, rules.strict)
    ),
)
SLEEP_SUMMARY = Fact(
    name="sleep_daily_summary",
    record_type=SLEEP,
    column_types={
        name: sql_type
        for name, (_, sql_type) in (sleep.LOG_FIELDS | sleep.TOTAL_FIELDS).items()
    },
    headline="minutes_asleep",
    rows=lambda rules: sleep.typed_summaries(rules.logs, rules.strict),
    in_depth=False,
)

ACTIVITY_FACTS = (STEPS, CALORIES, DISTANCE, SEDENTARY, HEARTRATE)
HOURLY_FACTS = (*ACTIVITY_FACTS, SLEEP_HOURS)
FACTS = (*HOURLY_FACTS, SLEEP_SUMMARY)


def precompute_fact_rows(
    payloads: DataFrame, facts: Sequence[Fact], rules: FactRules
) -> ParsedPayloads:
    """Materialize the fact rows of every valid payload, so that multiple load selections can share one parse."""
    parsed = _parse_for_facts(facts, payloads, rules)
    fact_rows = optimization_barrier(_fact_rows_struct(facts, rules)).alias("digest")
    return replace(
        parsed,
        rows=materialize(
            parsed.rows.where("valid").select(
                *PAYLOAD_KEY, "valid", "usable", fact_rows
            )
        ),
    )


def stage_facts(
    payloads: DataFrame | ParsedPayloads, facts: Sequence[Fact], rules: FactRules
) -> dict[Fact, DataFrame]:
    """Eagerly stage multiple facts in a single scan. The results are materialized and can be reused.

    `payloads` may be the output of `precompute_fact_rows` for the same facts and rules. A selected payload with no
    fact rows yields one row with only its key columns populated.
    """
    if isinstance(payloads, ParsedPayloads):
        parsed, fact_rows = payloads, F.col("digest")
    else:
        parsed = _parse_for_facts(facts, payloads, rules)
        fact_rows = _fact_rows_struct(facts, rules)
    staged_df = materialize(parsed.digest(fact_rows, rules.loads))
    return {
        fact: filter_record_types(staged_df, [fact.record_type]).select(
            *PAYLOAD_KEY, F.inline_outer(fact.name)
        )
        for fact in facts
    }


def union_fact_rows(
    rows_by_fact: Mapping[Fact, DataFrame], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Union the rows of multiple facts as (fact, subject_id, recorded_time, value) plus `extra_cols`."""
    return union_all(
        df.select(
            F.lit(fact.name).alias("fact"),
            "subject_id",
            F.col(fact.cursor).cast("timestamp_ntz").alias("recorded_time"),
            F.expr(fact.headline).cast("double").alias("value"),
            *extra_cols,
        )
        for fact, df in rows_by_fact.items()
    )


def _parse_for_facts(
    facts: Sequence[Fact], payloads: DataFrame, rules: FactRules
) -> ParsedPayloads:
    record_types = list(dict.fromkeys(fact.record_type for fact in facts))
    in_depth_types = [fact.record_type for fact in facts if fact.in_depth]
    return parse_bodies(
        payloads, record_types, in_depth=in_depth_types, by_hour=rules.by_hour
    )


def _fact_rows_struct(facts: Sequence[Fact], rules: FactRules) -> Column:
    return struct_of(
        **{
            fact.name: case_by_record_type(
                {fact.record_type: _get_fact_rows(fact, rules)}
            )
            for fact in facts
        }
    )


@built_once
def _get_fact_rows(fact: Fact, rules: FactRules) -> Column:
    return fact.rows(rules)
