"""Parse, validate and deduplicate wearable payloads.

A payload is *valid* if it has one of the six record types and its body is a single well-formed JSON object.
A valid payload is *usable* if its header date equals its `record_date` (activity) or `sleep` is an
array (sleep). The *current* payload for a subject, type and day is the most recently loaded usable one.

Every reader follows the same pattern: parse during the scan, reduce each payload to a small summary struct
(its *digest*), and only then shuffle to drop duplicates and superseded loads. This keeps JSON bodies out of
the shuffle, and map-side aggregation collapses days that were fetched or duplicated many times.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from pulsehouse.functions.arrays import optimization_barrier, struct_of
from pulsehouse.functions.json_text import (
    has_bare_fraction,
    has_long_number,
    is_object,
    parse_object_sql,
    record,
)
from pulsehouse.functions.leaves import parse_leaf
from pulsehouse.functions.reuse import built_once
from pulsehouse.settings import ACTIVITY_RESOURCES, RECORD_TYPES, SLEEP
from pulsehouse.sources.hour_texts import cut_out_hours, get_extracted_hours

DAY_KEY = ("subject_id", "record_type", "record_date")
PAYLOAD_KEY = (*DAY_KEY, "load_timestamp")

_HEADERS_SCHEMA = ArrayType(record("dateTime", "value"))
LOG_LEAF_FIELDS = (
    "logId",
    "dateOfSleep",
    "startTime",
    "endTime",
    "duration",
    "isMainSleep",
    "efficiency",
    "minutesAfterWakeup",
    "minutesAsleep",
    "minutesAwake",
    "minutesToFallAsleep",
    "timeInBed",
)
_INTERVALS_SCHEMA = ArrayType(record("dateTime", "level", "seconds"))
_LEVELS_SCHEMA = record(
    data=_INTERVALS_SCHEMA,
    shortData=_INTERVALS_SCHEMA,
    summary=MapType(StringType(), record("count", "minutes")),
)
_SLEEP_TOTALS_SCHEMA = record(
    "totalMinutesAsleep", "totalSleepRecords", "totalTimeInBed"
)

# Sleep bodies have string fields that must be preserved verbatim; activity values only need their numeric value.
_LOSES_PRECISION_SQL = f"if(record_type = '{SLEEP}', {has_bare_fraction('load_json')}, {has_long_number('load_json')})"


class Loads(Enum):
    """Strategy for selecting and deduplicating payloads."""

    EVERY = "every"
    """All valid payloads, with exact duplicates removed."""

    CURRENT = "current"
    """Only the current payload for each subject, type and day."""

    AS_GIVEN = "as_given"
    """All valid rows, without a shuffle. Use when the input is known to have no duplicates."""


@dataclass(frozen=True)
class ParsedPayloads:
    """The result of `parse_bodies`."""

    rows: DataFrame
    record_types: tuple[str, ...]

    def usable(self) -> "ParsedPayloads":
        return self.where(F.col("usable"))

    def where(self, condition: Column) -> "ParsedPayloads":
        return replace(self, rows=self.rows.where(condition))

    def digest(self, digest: Column, selection: Loads = Loads.CURRENT) -> DataFrame:
        """Return one row per selected payload, with the payload key and the fields of the `digest` struct."""
        candidates_df = self.rows.where(
            "usable" if selection is Loads.CURRENT else "valid"
        )
        digests_df = candidates_df.select(
            *PAYLOAD_KEY, optimization_barrier(digest).alias("digest")
        )
        if selection is Loads.EVERY:
            digests_df = digests_df.dropDuplicates(list(PAYLOAD_KEY))
        elif selection is Loads.CURRENT:
            digests_df = self._latest_per_day(digests_df)
        return digests_df.select(*PAYLOAD_KEY, "digest.*")

    def unnest(
        self, struct_array: Column, selection: Loads = Loads.CURRENT
    ) -> DataFrame:
        """Explode `struct_array` for each selected payload, returning the payload key and the struct fields."""
        return self.digest(struct_of(rows=struct_array), selection).select(
            *PAYLOAD_KEY, F.inline("rows")
        )

    def _latest_per_day(self, digests_df: DataFrame) -> DataFrame:
        """Keep the latest load for each subject, type and day.

        Grouping by subject and day only avoids a second shuffle when the record types are combined later.
        """
        load = F.struct("record_type", "load_timestamp", "digest")
        latest_loads = [
            F.max_by(load, case_by_record_type({name: F.col("load_timestamp")}))
            for name in self.record_types
        ]
        daily_df = digests_df.groupBy("subject_id", "record_date").agg(
            F.array(*latest_loads).alias("latest")
        )
        return daily_df.select(
            "subject_id", "record_date", F.inline(F.array_compact("latest"))
        )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add a `reason` column: 'unknown_type' or 'bad_json' for an invalid payload, null for a valid one."""
    is_known_type = F.col("record_type").isin(*RECORD_TYPES)
    reason = F.when(~is_known_type, "unknown_type").when(
        ~is_object("load_json"), "bad_json"
    )
    return payloads.withColumn("reason", optimization_barrier(reason))


def filter_valid_payloads(payloads: DataFrame) -> DataFrame:
    """Return the valid payloads, with their bodies still as raw JSON strings."""
    return validate_payloads(payloads).where(F.col("reason").isNull()).drop("reason")


def filter_record_types(payloads: DataFrame, record_types: Sequence[str]) -> DataFrame:
    """Filter payloads to the given record types. This enables partition pruning on the landing layer."""
    return payloads.where(F.col("record_type").isin(*record_types))


def case_by_record_type(branches: dict[str, Column]) -> Column:
    """Return the branch matching the row's record type, or null if there is none."""
    return F.coalesce(
        *[
            F.when(F.col("record_type") == name, value)
            for name, value in branches.items()
        ]
    )


def parse_bodies(
    payloads: DataFrame,
    record_types: Sequence[str] | None = None,
    *,
    in_depth: Sequence[str] = (),
    times_only: bool = False,
    by_hour: bool = False,
) -> ParsedPayloads:
    """Parse the payloads of `record_types` (all rows by default) in a single scan.

    `load_json` is replaced by the `valid` and `usable` flags and the parsed fields, whose leaf values remain
    strings: `header` and `header_date` for activities, `logs` and `sleep_totals` for sleep. Detail data is
    only parsed for the types in `in_depth`: activities then also get `intraday`, and sleep logs get `levels`.
    With `times_only`, intraday samples contain only their times.

    With `by_hour`, the samples of a canonical dataset go to `hour_texts` instead of `intraday`. For any other
    dataset, `hour_texts` is null.
    """
    if record_types is not None:
        payloads = filter_record_types(payloads, record_types)
    record_types = tuple(record_types or RECORD_TYPES)
    body, parsed_cols = _body_columns(record_types, tuple(in_depth), times_only)
    by_hour = by_hour and "intraday" in parsed_cols
    if by_hour:
        split_body = optimization_barrier(cut_out_hours("load_json"))
        remaining_json = F.when(
            F.col("record_type") == SLEEP, F.col("load_json")
        ).otherwise(F.col("cut.rest"))
        payloads = payloads.withColumn("cut", split_body).withColumn(
            "load_json", remaining_json
        )
    parsed_df = (
        payloads.withColumn("body", body)
        .withColumns(parsed_cols)
        .drop("load_json", "body")
    )
    if by_hour:
        parsed_df = parsed_df.withColumn(
            "hour_texts", get_extracted_hours(F.col("cut"), F.col("intraday.dataset"))
        ).drop("cut")
    return ParsedPayloads(parsed_df, record_types)


def parse_body_sql(
    record_types: Sequence[str], in_depth: Sequence[str], times_only: bool = False
) -> str:
    """Build the SQL expression that parses `load_json` as in `parse_bodies`, keeping the original field names."""
    header_fields, intraday_fields = _activity_field_names(record_types, in_depth)
    value_fields = ["value", "mets"] if "calories" in in_depth else ["value"]
    element_schema = record("time") if times_only else record("time", *value_fields)
    intraday_schema = record(
        "datasetInterval", "datasetType", dataset=ArrayType(element_schema)
    )
    fields = dict.fromkeys(header_fields.values(), _HEADERS_SCHEMA) | dict.fromkeys(
        intraday_fields.values(), intraday_schema
    )
    if SLEEP in record_types:
        levels_field = {"levels": _LEVELS_SCHEMA} if SLEEP in in_depth else {}
        fields |= {
            "sleep": ArrayType(record(*LOG_LEAF_FIELDS, **levels_field)),
            "summary": _SLEEP_TOTALS_SCHEMA,
        }
    return parse_object_sql(
        "load_json", record(**fields), _LOSES_PRECISION_SQL if in_depth else None
    )


def _activity_field_names(
    record_types: Sequence[str], in_depth: Sequence[str]
) -> tuple[dict[str, str], dict[str, str]]:
    """Return the header and intraday JSON field names, each keyed by record type."""
    header_fields = {
        name: f"activities-{ACTIVITY_RESOURCES[name]}"
        for name in record_types
        if name != SLEEP
    }
    return header_fields, {
        name: f"{field}-intraday"
        for name, field in header_fields.items()
        if name in in_depth
    }


@built_once
def _body_columns(
    record_types: tuple[str, ...], in_depth: tuple[str, ...], times_only: bool
) -> tuple[Column, dict[str, Column]]:
    """Build the parsed body expression for `parse_bodies` and the columns derived from it."""
    header_fields, intraday_fields = _activity_field_names(record_types, in_depth)
    body = F.col("body")
    columns = {
        "valid": F.col("record_type").isin(*record_types) & body.isNotNull(),
        "usable": F.lit(False),
    }
    if header_fields:
        columns["header"] = F.get(
            case_by_record_type(
                {name: body[field] for name, field in header_fields.items()}
            ),
            0,
        )
        columns["header_date"] = parse_leaf(columns["header"].dateTime, "date")
        columns["usable"] |= columns["header_date"].eqNullSafe(F.col("record_date"))
    if intraday_fields:
        columns["intraday"] = case_by_record_type(
            {name: body[field] for name, field in intraday_fields.items()}
        )
    if SLEEP in record_types:
        columns |= {
            "logs": case_by_record_type({SLEEP: body.sleep}),
            "sleep_totals": case_by_record_type({SLEEP: body.summary}),
        }
        columns["usable"] |= columns["logs"].isNotNull()

    return (
        optimization_barrier(
            F.expr(parse_body_sql(record_types, in_depth, times_only))
        ),
        columns,
    )
