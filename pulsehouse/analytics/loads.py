"""Load monitoring reports: completeness, data quality and late rows dropped by watermarks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import bind_once, struct_of
from pulsehouse.functions.clock import HOUR, local_date, seconds_between
from pulsehouse.functions.leaves import parse_leaf
from pulsehouse.operators.joins import salted_lookup_join, union_all
from pulsehouse.operators.ordered import add_preceding_max
from pulsehouse.session import materialize
from pulsehouse.settings import ACTIVITY_TYPES, MIN_FACT_DATE, RECORD_TYPES, SLEEP
from pulsehouse.sources.payloads import (
    DAY_KEY,
    PAYLOAD_KEY,
    Loads,
    case_by_record_type,
    parse_bodies,
    filter_valid_payloads,
)
from pulsehouse.staging import activity, sleep
from pulsehouse.staging.facts import (
    ACTIVITY_FACTS,
    DEFAULT_RULES,
    FACTS,
    HOURLY_FACTS,
    SLEEP_SUMMARY,
)


def plan_runs(runs: DataFrame, subjects: DataFrame, payloads: DataFrame) -> DataFrame:
    """Resolve each run's target date, validate the date and access token, and count the available payloads."""
    run_date = local_date(F.col("started_at"))
    manual_date = F.col("manual_date_to_load")
    target_date = F.when(manual_date.isNull(), F.date_sub(run_date, 1)).otherwise(
        parse_leaf(manual_date, "date")
    )
    status = (
        F.when(F.col("record_date").isNull(), "bad_date")
        .when(run_date > F.col("token_expires_on"), "token_expired")
        .otherwise("ready")
    )
    payload_counts = (
        filter_valid_payloads(payloads)
        .groupBy("subject_id", "record_date")
        .agg(F.count_distinct("record_type", "load_timestamp").alias("available"))
    )
    token_expiries = subjects.select("subject_id", "token_expires_on")
    dated_runs = salted_lookup_join(runs, token_expiries, ["subject_id"]).withColumn(
        "record_date", target_date
    )
    return salted_lookup_join(
        dated_runs, payload_counts, ["subject_id", "record_date"]
    ).select(
        "run_id",
        "subject_id",
        "record_date",
        status.alias("status"),
        F.coalesce(F.when(status == "ready", F.col("available")), F.lit(0)).alias(
            "payloads"
        ),
    )


def quality_report(payloads: DataFrame) -> DataFrame:
    """Count duplicates, invalid and unusable bodies, and sample errors per subject and raw record type."""

    def count_sample_errors(samples: Column) -> Column:
        return struct_of(
            bad_times=F.size(activity.dataset_elements()) - F.size(samples),
            null_values=F.size(samples) - F.size(F.array_compact(samples.value)),
            repeated_times=F.size(samples) - F.size(F.array_distinct(samples.second)),
        )

    error_counts = F.when(
        F.col("usable"),
        bind_once(activity.samples(ACTIVITY_TYPES), count_sample_errors),
    )
    error_columns = ["bad_times", "null_values", "repeated_times"]
    parsed_rows = parse_bodies(payloads, in_depth=ACTIVITY_TYPES).rows
    validated = parsed_rows.select(
        *PAYLOAD_KEY, "valid", "usable", F.inline(F.array(error_counts))
    )
    deduplicated = validated.groupBy(*validated.columns).agg(
        F.count("*").alias("copies")
    )
    return deduplicated.groupBy("subject_id", "record_type").agg(
        F.count("*").alias("payloads"),
        F.sum(F.col("copies") - 1).alias("extra_copies"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("valid") & ~F.col("usable")).alias("unusable"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in error_columns],
    )


def find_missing_days(payloads: DataFrame) -> DataFrame:
    """Find date ranges with no usable payload, per subject and record type, within the subject's observed range.

    Gaps are derived from observed dates rather than a date spine, so a distant outlier date adds no cost.
    """
    day = F.col("record_date")
    loads = parse_bodies(payloads).rows.select(*PAYLOAD_KEY, "usable").distinct()
    record_type_aggs = [
        struct_of(
            record_type=F.lit(name),
            delivered=F.bool_or((F.col("record_type") == name) & F.col("usable")),
            loads=F.count_if(F.col("record_type") == name),
        )
        for name in RECORD_TYPES
    ]
    subject_days = loads.groupBy("subject_id", day).agg(
        F.array(*record_type_aggs).alias("tallies")
    )
    date_window = Window.partitionBy("subject_id", "record_type").orderBy(day)
    day_after_last_usable = F.date_add(
        F.max(F.when(F.col("delivered"), day)).over(date_window), 1
    )
    return (
        subject_days.select("subject_id", day, F.inline("tallies"))
        .withColumn(
            "gap_start", F.coalesce(day_after_last_usable, F.min(day).over(date_window))
        )
        .withColumn(
            "unchanged_until",
            F.coalesce(F.date_sub(F.lead(day).over(date_window), 1), day),
        )
        .groupBy("subject_id", "record_type", "gap_start")
        .agg(
            F.max("unchanged_until").alias("gap_end"),
            (F.datediff(F.max("unchanged_until"), "gap_start") + 1).alias(
                "missing_days"
            ),
            F.sum(F.when(F.col("delivered"), 0).otherwise(F.col("loads"))).alias(
                "failed_loads"
            ),
        )
        .where(F.col("missing_days") > 0)
    )


def compute_fact_watermarks(
    payloads: DataFrame, subjects: DataFrame, min_date: date = MIN_FACT_DATE
) -> DataFrame:
    """Compute each subject's watermark per fact after a full build, and its lag behind that fact's latest."""
    event_times = struct_of(
        last_hour=F.array_max(_available_fact_hours()),
        sleep_date=sleep.log_field(sleep.first_log(), "recorded_date").cast(
            "timestamp_ntz"
        ),
    )
    parsed = parse_bodies(payloads, in_depth=RECORD_TYPES, times_only=True)
    payload_times = parsed.rows.select(
        "subject_id", "record_type", F.inline(F.array(event_times))
    )
    latest_times = materialize(
        union_all([payload_times, subjects.select("subject_id")])
        .groupBy("subject_id")
        .agg(
            *[
                F.max(
                    case_by_record_type({fact.record_type: F.col("last_hour")})
                ).alias(fact.name)
                for fact in HOURLY_FACTS
            ],
            F.max("sleep_date").alias(SLEEP_SUMMARY.name),
        )
    )
    watermarks = latest_times.unpivot(
        "subject_id", [fact.name for fact in FACTS], "fact", "latest"
    ).select(
        "fact",
        "subject_id",
        F.coalesce("latest", F.lit(min_date).cast("timestamp_ntz")).alias("mark"),
        F.col("latest").isNull().alias("from_floor"),
    )
    max_watermarks = watermarks.groupBy("fact").agg(F.max("mark").alias("freshest"))
    hours_behind = F.floor(seconds_between(F.col("mark"), F.col("freshest")) / HOUR)
    return watermarks.join(F.broadcast(max_watermarks), "fact").select(
        *watermarks.columns, hours_behind.alias("hours_behind")
    )


def count_late_rows(payloads: DataFrame, min_date: date = MIN_FACT_DATE) -> DataFrame:
    """Count the hours each load would append or drop as late if every load were transformed separately."""
    parsed = parse_bodies(
        payloads, RECORD_TYPES, in_depth=RECORD_TYPES, times_only=True
    )
    load_hours = parsed.digest(
        struct_of(hours=_available_fact_hours()), Loads.EVERY
    ).where(F.size("hours") > 0)
    history = add_preceding_max(
        load_hours,
        ["subject_id", "record_type"],
        "load_timestamp",
        earlier=F.array_max("hours"),
    )
    watermark = F.greatest("earlier", F.lit(min_date).cast("timestamp_ntz"))
    appended_count = F.size(F.filter("hours", lambda hour: hour > watermark)).cast(
        "bigint"
    )
    return history.select(
        "subject_id",
        "record_type",
        "load_timestamp",
        "record_date",
        watermark.alias("mark"),
        appended_count.alias("appended"),
        (F.size("hours") - appended_count).alias("dropped"),
    )


def reload_changes(payloads: DataFrame) -> DataFrame:
    """Return the hours added, removed or changed by each usable reload of an activity day."""
    measures = [fact.headline for fact in ACTIVITY_FACTS]

    def compute_primary_measure(bucket: Column) -> dict[str, Column]:
        return {
            "value": F.coalesce(*activity.compute_measures(bucket, measures).values())
        }

    def key_by_time(hours: Column) -> Column:
        return F.map_from_arrays(hours.recorded_time, hours)

    hours = activity.aggregate_by_bucket(
        activity.samples(ACTIVITY_TYPES), HOUR, compute_primary_measure
    )
    usable_payloads = activity.parse_samples(payloads, ACTIVITY_TYPES).usable()
    loads = usable_payloads.digest(struct_of(hours=hours), Loads.EVERY)
    reloads = add_preceding_max(
        loads, DAY_KEY, "load_timestamp", previous=F.struct("load_timestamp", "hours")
    )
    hour_pairs = F.map_zip_with(
        key_by_time(F.col("previous.hours")),
        key_by_time(F.col("hours")),
        lambda _, old, new: struct_of(old=old, new=new),
    )
    old, new = F.col("pair.old"), F.col("pair.new")
    return (
        reloads.select("*", F.explode(hour_pairs).alias("recorded_time", "pair"))
        .where(~old.eqNullSafe(new))
        .select(
            "subject_id",
            "record_type",
            "load_timestamp",
            "recorded_time",
            F.col("previous.load_timestamp").alias("previous_load"),
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            old.value.cast("double").alias("old_value"),
            new.value.cast("double").alias("new_value"),
        )
    )


def find_skewed_days(payloads: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find subject-days that account for at least `min_share` of all rows, including duplicates and bad bodies.

    A frequent-items sketch yields a bounded candidate set with no false negatives. A second scan counts
    only those candidates, so neither pass shuffles one row per subject-day.
    """
    hashed_keys = payloads.select(
        "subject_id",
        "record_date",
        F.xxhash64("subject_id", "record_date").alias("item"),
    )
    candidates = hashed_keys.freqItems(["item"], support=min_share / 2).first()[0]
    candidate_day = F.when(
        F.col("item").isin(candidates), F.struct("subject_id", "record_date")
    )
    counts = hashed_keys.groupBy(candidate_day.alias("day")).agg(
        F.count("*").alias("rows")
    )
    summary = counts.agg(
        F.sum("rows").alias("total_rows"),
        F.collect_list(F.struct("day", "rows")).alias("days"),
    )
    return (
        summary.select("total_rows", F.inline("days"))
        .where(
            F.col("day").isNotNull()
            & (F.col("rows") / F.col("total_rows") >= min_share)
        )
        .select("day.*", F.col("rows").alias("estimated_rows"), "total_rows")
    )


def _available_fact_hours() -> Column:
    """Return the hours for which a parsed payload of any type has fact rows, without reading sample values."""
    hour_ends = F.array_distinct(
        F.transform(
            activity.sample_seconds(), lambda second: F.floor(second / HOUR) + 1
        )
    )
    activity_hours = F.transform(
        hour_ends, lambda hour: activity.sample_time(hour * HOUR)
    )
    sleep_hours = F.array_distinct(
        sleep.level_seconds(DEFAULT_RULES.logs, DEFAULT_RULES.split).bucket_end
    )
    return F.when(F.col("record_type") == SLEEP, sleep_hours).otherwise(activity_hours)
