"""Parse sleep logs into timelines and hourly minutes per sleep level.

A log contains consecutive *stages* and *short wakes* that overlap them. Its *timeline* splits each stage
around the wakes it contains, which is required for the per-level totals to match what the device reports.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import (
    bind_once,
    coalesce_to_empty,
    struct_of,
    aggregate_by_key,
    total,
)
from pulsehouse.functions.clock import HOUR, MINUTE, add_seconds, seconds_between
from pulsehouse.functions.leaves import parse_leaf
from pulsehouse.functions.reuse import built_once
from pulsehouse.operators import intervals
from pulsehouse.settings import SLEEP, STAGE_LEVELS
from pulsehouse.sources.payloads import Loads, ParsedPayloads, parse_bodies

# Output column name -> (JSON key, SQL type) for the fields of a log and of the body's summary.
LOG_FIELDS = {
    "recorded_date": ("dateOfSleep", "date"),
    "duration": ("duration", "int"),
    "efficiency": ("efficiency", "smallint"),
    "sleep_end_time": ("endTime", "timestamp_ntz"),
    "is_main_sleep": ("isMainSleep", "boolean"),
    "minutes_after_wakeup": ("minutesAfterWakeup", "smallint"),
    "minutes_asleep": ("minutesAsleep", "smallint"),
    "minutes_awake": ("minutesAwake", "smallint"),
    "minutes_to_fall_asleep": ("minutesToFallAsleep", "smallint"),
    "sleep_start_time": ("startTime", "timestamp_ntz"),
    "minutes_in_bed": ("timeInBed", "smallint"),
}
TOTAL_FIELDS = {
    "total_minutes_asleep": ("totalMinutesAsleep", "smallint"),
    "total_sleep_records": ("totalSleepRecords", "smallint"),
    "total_time_in_bed": ("totalTimeInBed", "smallint"),
}
MILLISECONDS_PER_MINUTE = 60_000


class Logs(Enum):
    """Which of a payload's sleep logs to read. The first log is sometimes a nap."""

    FIRST = "first"
    MAIN = "main"
    ALL = "all"


class Split(Enum):
    """How a timeline segment is allocated across hourly buckets; see `split_once` and `split_exactly`."""

    ONCE = "once"
    EXACT = "exact"


def parse_sleep(payloads: DataFrame, levels: bool = True) -> ParsedPayloads:
    """Parse sleep payload bodies, including their stages and short wakes if `levels` is set."""
    return parse_bodies(payloads, [SLEEP], in_depth=[SLEEP] if levels else [])


@built_once
def chosen_logs(logs: Logs) -> Column:
    """Return the array of a parsed payload's logs selected by `logs`."""
    all_logs = coalesce_to_empty(F.col("logs"))
    if logs is Logs.ALL:
        return all_logs
    return F.slice(
        (
            all_logs
            if logs is Logs.FIRST
            else F.filter(all_logs, lambda log: log.isMainSleep == "true")
        ),
        1,
        1,
    )


def first_log() -> Column:
    """Return a parsed payload's first log, or null if there is none."""
    return F.get("logs", 0)


def main_log() -> Column:
    """Return a parsed payload's first log flagged as the main sleep, or null if there is none."""
    return F.get(chosen_logs(Logs.MAIN), 0)


def log_field(log: Column, name: str, strict: bool = False) -> Column:
    """Parse one of `LOG_FIELDS` from a log. `duration` is converted from milliseconds and truncated to whole minutes."""
    json_key, sql_type = LOG_FIELDS[name]
    value = parse_leaf(log[json_key], sql_type, strict)
    return (
        (value / MILLISECONDS_PER_MINUTE).cast(sql_type)
        if name == "duration"
        else value
    )


def total_field(name: str, strict: bool = False) -> Column:
    """Parse one of `TOTAL_FIELDS` from a parsed payload's summary."""
    json_key, sql_type = TOTAL_FIELDS[name]
    return parse_leaf(F.col("sleep_totals")[json_key], sql_type, strict)


@built_once
def log_intervals(logs: Logs, strict: bool = False) -> Column:
    """Return the selected logs as (log_pos, log_id, stages, wakes) structs. Each interval includes its `element_pos`."""
    return F.transform(
        chosen_logs(logs),
        lambda log, position: struct_of(
            log_pos=position,
            log_id=log.logId,
            stages=_parse_valid_intervals(log.levels.data, strict),
            wakes=_parse_valid_intervals(log.levels.shortData, strict),
        ),
    )


@built_once
def timelines(logs: Logs, strict: bool = False) -> Column:
    """Return the selected logs as (log_id, pieces) structs, where `pieces` holds the log's timeline segments."""
    return F.transform(
        log_intervals(logs, strict),
        lambda log: struct_of(
            log_id=log.log_id, pieces=intervals.overlay_intervals(log.stages, log.wakes)
        ),
    )


def pieces(logs: Logs, strict: bool = False) -> Column:
    """Flatten the timeline segments of all selected logs into one array."""
    return F.flatten(timelines(logs, strict).pieces)


def stages(logs: Logs) -> Column:
    """Flatten the stages of all selected logs into one array."""
    return F.flatten(
        F.transform(
            chosen_logs(logs), lambda log: _parse_valid_intervals(log.levels.data)
        )
    )


@built_once
def level_seconds(
    logs: Logs, split: Split, width: int = HOUR, strict: bool = False
) -> Column:
    """Allocate a parsed payload's timeline segments to time buckets, as (bucket_end, level, seconds) structs."""
    return _split_into_buckets(pieces(logs, strict), split, width)


def aggregate_level_minutes(
    allocations: Column, levels: Sequence[str] = STAGE_LEVELS
) -> Column:
    """Sum `level_seconds` output into (recorded_time, minutes per level). Levels not in `levels` contribute zero."""

    def sum_minutes(bucket: Column, level: str) -> Column:
        seconds = F.filter(bucket, lambda allocation: allocation.level == level).seconds
        return F.aggregate(seconds, F.lit(0.0), lambda acc, x: acc + x) / MINUTE

    return aggregate_by_key(
        allocations,
        lambda allocation: allocation.bucket_end,
        lambda end, bucket: struct_of(
            recorded_time=end, **{level: sum_minutes(bucket, level) for level in levels}
        ),
    )


def typed_summaries(logs: Logs, strict: bool = False) -> Column:
    """Return each selected log's typed fields with the payload's totals. The log fields are null if no log is selected."""
    totals = {name: total_field(name, strict) for name in TOTAL_FIELDS}
    return F.transform(
        _select_logs_or_null(logs),
        lambda log: struct_of(
            **{name: log_field(log, name, strict) for name in LOG_FIELDS}, **totals
        ),
    )


def timeline(
    payloads: DataFrame, loads: Loads = Loads.EVERY, logs: Logs = Logs.FIRST
) -> DataFrame:
    """Return one row per timeline segment of each selected log."""
    segments_df = (
        parse_sleep(payloads)
        .unnest(timelines(logs), loads)
        .select("*", F.inline("pieces"))
    )
    return segments_df.select(
        "subject_id", "log_id", "level", "start_time", "end_time", "load_timestamp"
    )


def aggregate_log_hours(
    payloads: DataFrame, loads: Loads, logs: Logs, split: Split, width: int = HOUR
) -> DataFrame:
    """Sum the seconds in each sleep level per log and hour, as `level_<name>` columns such as `level_light`."""
    hours_per_log = F.transform(
        timelines(logs),
        lambda log: struct_of(
            log_id=log.log_id,
            hours=aggregate_level_minutes(
                _split_into_buckets(log.pieces, split, width)
            ),
        ),
    )
    hourly_df = (
        parse_sleep(payloads)
        .unnest(hours_per_log, loads)
        .select("*", F.inline("hours"))
    )
    seconds_cols = [
        F.round(F.col(level) * MINUTE).cast("bigint").alias(f"level_{level}")
        for level in STAGE_LEVELS
    ]
    return hourly_df.select(
        "subject_id", "recorded_time", *seconds_cols, "log_id", "load_timestamp"
    )


def extract_raw_summaries(payloads: DataFrame, loads: Loads, logs: Logs) -> DataFrame:
    """Return the `typed_summaries` rows under their JSON field names, plus the log ID. All fields but the date stay strings."""
    summaries = F.transform(
        _select_logs_or_null(logs),
        lambda log: struct_of(log=log, totals=F.col("sleep_totals")),
    )
    unnested_df = parse_sleep(payloads, levels=False).unnest(summaries, loads)
    flattened_df = unnested_df.select(
        "subject_id", "log.*", "totals.*", "load_timestamp"
    )
    return flattened_df.withColumn(
        "dateOfSleep", parse_leaf(F.col("dateOfSleep"), "date")
    )


def extract_typed_intervals(payloads: DataFrame) -> DataFrame:
    """Return one row per stage and per short wake, across all logs and loads."""
    intervals_by_kind = F.create_map(
        F.lit("stage"), F.col("stages"), F.lit("short_wake"), F.col("wakes")
    )
    key_cols = ["subject_id", "load_timestamp", "log_pos"]
    by_kind_df = _explode_logs(payloads, Logs.ALL).select(
        *key_cols, "log_id", F.explode(intervals_by_kind).alias("kind", "spans")
    )
    seconds = seconds_between(F.col("start_time"), F.col("end_time")).cast("int")
    return by_kind_df.select("*", F.inline("spans")).select(
        *key_cols,
        "kind",
        "element_pos",
        "log_id",
        "level",
        "start_time",
        "end_time",
        seconds.alias("seconds"),
    )


def pair_stages_with_wakes(payloads: DataFrame, logs: Logs = Logs.FIRST) -> DataFrame:
    """Pair each stage with every short wake it contains. A stage with none yields one row with `interrupted` false."""
    key_cols = ["subject_id", "load_timestamp", "log_id"]
    stage, wake = F.col("stage"), F.col("wake")
    pairs_df = (
        _explode_logs(payloads, logs)
        .select(*key_cols, "wakes", F.explode("stages").alias("stage"))
        .withColumn(
            "wake", F.explode_outer(intervals.filter_contained(stage, F.col("wakes")))
        )
    )
    return pairs_df.select(
        *key_cols,
        stage.level.alias("stage_level"),
        stage.start_time.alias("stage_start"),
        stage.end_time.alias("stage_end"),
        wake.level.alias("wake_level"),
        wake.start_time.alias("wake_start"),
        wake.end_time.alias("wake_end"),
        wake.isNotNull().alias("interrupted"),
    )


def get_corrected_sleep_hours(payloads: DataFrame) -> DataFrame:
    """Return minutes per level and hour with all corrections applied: current loads, all logs and exact bucket overlaps."""
    other_col = "other_levels"
    level_cols = [*STAGE_LEVELS, other_col]
    allocations = F.transform(
        level_seconds(Logs.ALL, Split.EXACT),
        lambda allocation: F.when(
            allocation.level.isin(*STAGE_LEVELS), allocation
        ).otherwise(allocation.withField("level", F.lit(other_col))),
    )
    hourly_df = parse_sleep(payloads).unnest(
        aggregate_level_minutes(allocations, level_cols)
    )
    return hourly_df.groupBy("subject_id", "recorded_time").agg(
        *[F.sum(name).alias(name) for name in level_cols]
    )


def get_current_logs(payloads: DataFrame) -> DataFrame:
    """Return one row per log in each current payload, including naps, with its share of the day's minutes asleep."""
    typed_logs = F.transform(
        "logs",
        lambda log, position: struct_of(
            log_pos=position,
            log_id=log.logId,
            is_main_sleep=log_field(log, "is_main_sleep"),
            start_time=log_field(log, "sleep_start_time"),
            end_time=log_field(log, "sleep_end_time"),
            duration=log_field(log, "duration"),
            minutes_asleep=log_field(log, "minutes_asleep"),
            efficiency=log_field(log, "efficiency"),
        ),
    )

    def add_asleep_share(logs: Column) -> Column:
        total_asleep = total(logs.minutes_asleep, "bigint")
        return F.transform(
            logs,
            lambda log: log.withField(
                "asleep_share", F.try_divide(log.minutes_asleep, total_asleep)
            ),
        )

    logs_with_share = bind_once(typed_logs, add_asleep_share)
    parsed = parse_sleep(payloads, levels=False)
    return parsed.unnest(logs_with_share).drop("record_type", "load_timestamp")


def _split_into_buckets(segments: Column, split: Split, width: int) -> Column:
    split_fn = intervals.split_once if split is Split.ONCE else intervals.split_exactly
    return F.flatten(F.transform(segments, lambda segment: split_fn(segment, width)))


def _select_logs_or_null(logs: Logs) -> Column:
    return F.when(F.size(chosen_logs(logs)) > 0, chosen_logs(logs)).otherwise(
        F.array(F.lit(None))
    )


def _explode_logs(payloads: DataFrame, logs: Logs) -> DataFrame:
    return parse_sleep(payloads).unnest(log_intervals(logs), Loads.EVERY)


def _parse_valid_intervals(elements: Column, strict: bool = False) -> Column:
    """Parse elements into intervals, keeping those with a level, a valid start time and a valid non-negative duration."""

    def parse_interval(element: Column, position: Column) -> Column:
        seconds = parse_leaf(element.seconds, "int", strict)
        return bind_once(
            parse_leaf(element.dateTime, "timestamp_ntz", strict),
            lambda start: struct_of(
                start_time=start,
                end_time=add_seconds(start, seconds),
                level=element.level,
                element_pos=position,
            ),
        )

    spans = F.transform(coalesce_to_empty(elements), parse_interval)
    return F.filter(
        spans, lambda span: span.level.isNotNull() & (span.start_time <= span.end_time)
    )
