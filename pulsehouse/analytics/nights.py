"""Nightly sleep reports computed from the current sleep payloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import (
    bind_once,
    consecutive_pairs,
    coalesce_to_empty,
    struct_of,
    total,
)
from pulsehouse.functions.clock import (
    HOUR,
    MINUTE,
    add_seconds,
    is_weekend,
    minutes_between,
    seconds_between,
)
from pulsehouse.functions.leaves import parse_leaf
from pulsehouse.operators import intervals
from pulsehouse.settings import SLEEPING_LEVELS
from pulsehouse.sources.payloads import case_by_record_type
from pulsehouse.staging.activity import pack_current_series, join_samples_to_spans
from pulsehouse.staging.sleep import (
    Logs,
    first_log,
    log_field,
    log_intervals,
    main_log,
    parse_sleep,
    pieces,
    stages,
)

NIGHT_KEY = ("subject_id", "record_date")


def reconcile_sleep_levels(payloads: DataFrame) -> DataFrame:
    """Reconcile each first log's timeline with the device summary, per sleep level.

    `agrees` is true when the two durations differ by less than a minute.
    """
    summary = first_log().levels.summary

    def compare_level(timeline: Column, level: Column) -> Column:
        level_segments = F.filter(timeline, lambda segment: segment.level == level)
        return struct_of(
            level=level,
            pieces=F.size(level_segments).cast("bigint"),
            timeline_seconds=_total_duration_seconds(level_segments),
            device_count=parse_leaf(summary[level]["count"], "int"),
            device_minutes=parse_leaf(summary[level].minutes, "int"),
        )

    def compare_all_levels(timeline: Column) -> Column:
        levels = F.array_union(timeline.level, coalesce_to_empty(F.map_keys(summary)))
        return F.transform(levels, lambda level: compare_level(timeline, level))

    diff_seconds = (
        F.col("timeline_seconds") - F.col("device_minutes").cast("bigint") * MINUTE
    )
    return _explode_sleep_rows(
        payloads, bind_once(pieces(Logs.FIRST), compare_all_levels)
    ).withColumn("agrees", F.abs(diff_seconds) < MINUTE)


def find_unmatched_short_wakes(payloads: DataFrame) -> DataFrame:
    """Return the short wakes in first logs that are missing from the timeline because no single stage contains them."""

    def summarize_wake(wake: Column, all_stages: Column) -> Column:
        overlaps = F.transform(
            all_stages, lambda stage: intervals.overlap_seconds(stage, wake)
        )
        positive_overlaps = F.filter(overlaps, lambda seconds: seconds > 0)
        return struct_of(
            element_pos=wake.element_pos,
            start_time=wake.start_time,
            end_time=wake.end_time,
            stages_touched=F.size(positive_overlaps).cast("bigint"),
            overlap_seconds=F.coalesce(total(positive_overlaps, "bigint"), F.lit(0)),
        )

    def find_unmatched(log: Column) -> Column:
        unmatched_wakes = F.filter(
            log.wakes,
            lambda wake: ~F.exists(
                log.stages, lambda stage: intervals.contains(stage, wake)
            ),
        )
        return F.transform(
            unmatched_wakes, lambda wake: summarize_wake(wake, log.stages)
        )

    reason = F.when(F.col("stages_touched") == 0, "outside").otherwise("straddles")
    return _explode_sleep_rows(
        payloads, bind_once(F.get(log_intervals(Logs.FIRST), 0), find_unmatched)
    ).withColumn("reason", reason)


def sleep_architecture(payloads: DataFrame) -> DataFrame:
    """Compute the onset, time asleep, awakenings, deep sleep share and REM latency of each main sleep."""

    def compute_metrics(
        sleep_segments: Column, night: Column, interruptions: Column
    ) -> Column:
        awakenings = F.filter(
            interruptions,
            lambda segment: ~F.array_contains(
                interruptions.end_time, segment.start_time
            ),
        )
        deep_segments = F.filter(
            sleep_segments, lambda segment: segment.level == "deep"
        )
        first_rem_start = F.array_min(
            F.filter(sleep_segments, lambda segment: segment.level == "rem").start_time
        )
        return struct_of(
            onset=night.start_time,
            final_wake=night.end_time,
            asleep_seconds=_total_duration_seconds(sleep_segments),
            awake_seconds=_total_duration_seconds(interruptions),
            awakenings=F.size(awakenings).cast("bigint"),
            deep_share=F.try_divide(
                _total_duration_seconds(deep_segments),
                _total_duration_seconds(sleep_segments),
            ),
            rem_latency_seconds=seconds_between(night.start_time, first_rem_start),
        )

    def summarize_timeline(timeline: Column) -> Column:
        sleep_segments = F.filter(
            timeline, lambda segment: segment.level.isin(*SLEEPING_LEVELS)
        )
        wake_segments = F.filter(
            timeline, lambda segment: ~segment.level.isin(*SLEEPING_LEVELS)
        )
        sleep_period = struct_of(
            start_time=F.array_min(sleep_segments.start_time),
            end_time=F.array_max(sleep_segments.end_time),
        )
        return bind_once(
            sleep_period,
            lambda night: bind_once(
                intervals.filter_contained(night, wake_segments),
                lambda interruptions: compute_metrics(
                    sleep_segments, night, interruptions
                ),
            ),
        )

    nights = parse_sleep(payloads).digest(
        bind_once(_main_timeline(), summarize_timeline)
    )
    return nights.where(F.col("onset").isNotNull()).drop(
        "record_type", "load_timestamp"
    )


def compute_stage_transitions(payloads: DataFrame) -> DataFrame:
    """Compute each subject's main sleep stage transition counts and probabilities, and the mean time in the prior stage."""
    sortable_stages = F.transform(
        intervals.filter_non_empty(stages(Logs.MAIN)),
        lambda s: struct_of(
            start=s.start_time,
            position=s.element_pos,
            level=s.level,
            seconds=intervals.length(s),
        ),
    )
    transitions = F.transform(
        consecutive_pairs(F.sort_array(sortable_stages)),
        lambda pair: struct_of(
            from_level=pair.before.level,
            to_level=pair.after.level,
            seconds=pair.before.seconds,
        ),
    )
    group_keys = ["subject_id", "from_level", "to_level"]
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("subject_id", "from_level")
    )
    return (
        _explode_sleep_rows(payloads, transitions)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("transitions"),
            F.avg("seconds").alias("mean_from_seconds"),
        )
        .select(
            *group_keys,
            "transitions",
            (F.col("transitions") / outgoing_total).alias("probability"),
            "mean_from_seconds"
        )
    )


def compute_sleep_regularity(payloads: DataFrame) -> DataFrame:
    """Compute the variability of each subject's main sleep midpoint, measured in minutes after midnight."""
    day = F.col("record_date")
    midpoint = F.col("midpoint")
    start = F.col("sleep_start_time")
    end = F.col("sleep_end_time")
    subject_window = Window.partitionBy("subject_id").orderBy(day)
    previous_midpoint = F.when(
        F.datediff(day, F.lag(day).over(subject_window)) == 1,
        F.lag(midpoint).over(subject_window),
    )
    weekend_shift = F.avg(F.when(is_weekend(day), midpoint)) - F.avg(
        F.when(~is_weekend(day), midpoint)
    )
    return (
        _select_main_log_fields(payloads, "sleep_start_time", "sleep_end_time")
        .where(start < end)
        .withColumn(
            "midpoint", (minutes_between(day, start) + minutes_between(day, end)) / 2
        )
        .withColumn("change", F.abs(midpoint - previous_midpoint))
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("nights"),
            F.avg(midpoint).alias("mean_midpoint"),
            F.stddev_samp(midpoint).alias("sd_midpoint"),
            weekend_shift.alias("weekend_shift"),
            F.avg("change").alias("mean_nightly_change"),
        )
    )


def heartrate_by_level(payloads: DataFrame) -> DataFrame:
    """Aggregate heart rate per level of each main sleep, regardless of which day's payload holds the samples."""
    segments = _explode_sleep_rows(payloads, _main_timeline())
    joined = join_samples_to_spans(
        segments, pack_current_series(payloads, ["heartrate"]), "start_time", "end_time"
    )
    segment_seconds = F.when(
        F.col("value").isNull(), seconds_between(F.col("start_time"), F.col("end_time"))
    )
    return joined.groupBy(*NIGHT_KEY, "level").agg(
        F.sum(segment_seconds).alias("level_seconds"),
        F.count("value").alias("samples"),
        F.avg("value").alias("avg_heartrate"),
        F.min("value").alias("min_heartrate"),
        F.max("value").alias("max_heartrate"),
    )


def activity_before_bed(payloads: DataFrame, hours: int = 3) -> DataFrame:
    """Return total steps and mean heart rate in the `hours` before each main sleep, with its sleep quality metrics."""
    nights = _select_main_log_fields(
        payloads, "sleep_start_time", "efficiency", "minutes_asleep"
    )
    nights = nights.withColumnRenamed("sleep_start_time", "bed_time")
    evenings = nights.withColumn(
        "evening_start", add_seconds(F.col("bed_time"), -hours * HOUR)
    )
    joined = join_samples_to_spans(
        evenings,
        pack_current_series(payloads, ["steps", "heartrate"]),
        "evening_start",
        "bed_time",
    )
    return joined.groupBy(*nights.columns).agg(
        F.sum(case_by_record_type({"steps": F.col("value").cast("bigint")})).alias(
            "evening_steps"
        ),
        F.avg(case_by_record_type({"heartrate": F.col("value")})).alias(
            "evening_heartrate"
        ),
    )


def _explode_sleep_rows(payloads: DataFrame, rows: Column) -> DataFrame:
    return parse_sleep(payloads).unnest(rows).drop("record_type", "load_timestamp")


def _select_main_log_fields(payloads: DataFrame, *field_names: str) -> DataFrame:
    fields = bind_once(
        main_log(),
        lambda log: struct_of(**{name: log_field(log, name) for name in field_names}),
    )
    return (
        parse_sleep(payloads, levels=False)
        .digest(fields)
        .select(*NIGHT_KEY, *field_names)
    )


def _main_timeline() -> Column:
    return intervals.filter_non_empty(pieces(Logs.MAIN))


def _total_duration_seconds(segments: Column) -> Column:
    return F.aggregate(
        segments,
        F.lit(0).cast("bigint"),
        lambda acc, segment: acc + intervals.length(segment),
    )
