"""Intraday samples and time-bucketed aggregates for the five activity types.

A *sample* is a dataset element with a valid time in a payload with a valid header date. Buckets are labelled
by their end time, so 00:00:00 falls in the 01:00 bucket and 23:59 in the next day's midnight bucket.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import (
    bind_once,
    count_below,
    coalesce_to_empty,
    struct_of,
    aggregate_by_key,
    total,
)
from pulsehouse.functions.clock import DAY, HOUR, MINUTE, add_seconds, seconds_between
from pulsehouse.functions.leaves import (
    parse_leaf,
    parse_numeric_array,
    second_of_day,
    filter_valid_times,
)
from pulsehouse.functions.numeric import exact_sum, rounded_mean
from pulsehouse.functions.reuse import built_once
from pulsehouse.settings import ACTIVITY_TYPES
from pulsehouse.sources.hour_texts import hour_of, extract_numbers
from pulsehouse.sources.payloads import (
    Loads,
    ParsedPayloads,
    case_by_record_type,
    parse_bodies,
)

EXACT = "decimal(28,18)"
EXACT_TOTAL_TYPE = "decimal(38,18)"
ROUNDED_TYPE = "decimal(18,2)"

# Steps are integers and calories keep three decimal places; distance (km), sedentary minutes and heart rate are not rounded.
VALUE_TYPES = {
    "steps": "int",
    "calories": "decimal(10,3)",
    "distance": EXACT,
    "sedentary": EXACT,
    "heartrate": EXACT,
}


@dataclass(frozen=True)
class Measure:
    """An output column aggregated from an array of samples of one record type."""

    record_type: str
    sql_type: str
    compute: Callable[[Column], Column]


MEASURES = {
    "num_steps": Measure("steps", "bigint", lambda s: total(s.value, "bigint")),
    "avg_mets": Measure(
        "calories", ROUNDED_TYPE, lambda s: rounded_mean(s.mets, "bigint")
    ),
    "total_calories": Measure(
        "calories", ROUNDED_TYPE, lambda s: F.round(total(s.value, "decimal(17,3)"), 2)
    ),
    # Round before scaling, because the unrounded product would exceed the 38-digit decimal precision limit.
    "distance_in_meters": Measure(
        "distance", ROUNDED_TYPE, lambda s: F.round(exact_sum(s.value), 5) * 1000
    ),
    "minutes_sedentary": Measure("sedentary", EXACT, lambda s: exact_sum(s.value)),
    "avg_heartrate": Measure(
        "heartrate", ROUNDED_TYPE, lambda s: rounded_mean(s.value)
    ),
    "max_heartrate": Measure("heartrate", EXACT, lambda s: F.array_max(s.value)),
    "min_heartrate": Measure("heartrate", EXACT, lambda s: F.array_min(s.value)),
}

# Equivalent aggregates for all-integer values, which avoid per-sample decimal arithmetic.
_INTEGER_AGGREGATES = {
    "distance_in_meters": lambda s: total(s.value, "bigint") * 1000,
    "minutes_sedentary": lambda s: total(s.value, "bigint"),
    "avg_heartrate": lambda s: rounded_mean(s.value, "bigint"),
}
# Zeros do not affect these sums, so they can be skipped during parsing.
_SUM_MEASURES = {"num_steps", "distance_in_meters", "minutes_sedentary"}


def get_record_types(measures: Sequence[str]) -> tuple[str, ...]:
    """Return the distinct record types that the given measures are computed from."""
    return tuple(dict.fromkeys(MEASURES[name].record_type for name in measures))


def parse_samples(
    payloads: DataFrame, record_types: Sequence[str], by_hour: bool = False
) -> ParsedPayloads:
    """Parse payload bodies with the fields needed by `samples`, or by `hourly_measures` if `by_hour` is set."""
    return parse_bodies(payloads, record_types, in_depth=record_types, by_hour=by_hour)


def dataset_elements(strict: bool = False) -> Column:
    """Return a parsed payload's dataset elements, or an empty array if its header date is missing or invalid."""
    has_valid_date = parse_leaf(F.col("header.dateTime"), "date", strict).isNotNull()
    return coalesce_to_empty(F.when(has_valid_date, F.col("intraday.dataset")))


def sample_seconds() -> Column:
    """Return each sample's second of the day, for callers that do not need the values."""
    return F.transform(_elements_with_valid_time().time, second_of_day)


def samples(
    record_types: Sequence[str], strict: bool = False, with_mets: bool = False
) -> Column:
    """Return a parsed payload's samples in source order, as (second, value[, mets]) structs."""
    return _typed_samples(tuple(record_types), strict, with_mets)


def non_null_samples(record_types: Sequence[str]) -> Column:
    """Return a parsed payload's samples that have a non-null value."""
    return F.filter(samples(record_types), lambda sample: sample.value.isNotNull())


def sample_duration_seconds() -> Column:
    """Return a parsed payload's sampling interval in seconds, or null unless it is a positive number of minutes."""
    minutes = parse_leaf(F.col("intraday.datasetInterval"), "int").cast("bigint")
    return F.when(
        (F.col("intraday.datasetType") == "minute") & (minutes > 0), minutes * MINUTE
    )


def sample_time(second: Column) -> Column:
    """Convert a second of the day to a local timestamp on the parsed payload's header date."""
    return add_seconds(F.col("header_date"), second)


def compute_measures(
    sample_array: Column, measures: Sequence[str]
) -> dict[str, Column]:
    """Compute each measure over an array of samples. A measure is null for other record types and on overflow."""
    selected_measures = {name: MEASURES[name] for name in measures}
    return {
        name: case_by_record_type(
            {
                measure.record_type: measure.compute(sample_array).try_cast(
                    measure.sql_type
                )
            }
        )
        for name, measure in selected_measures.items()
    }


@built_once
def day_measure(name: str) -> Column:
    """Compute a measure over a parsed payload's values for the whole day, without converting sample times."""
    measure = MEASURES[name]
    day_values = struct_of(
        value=parse_numeric_array(
            _elements_with_valid_time().value, VALUE_TYPES[measure.record_type]
        )
    )
    return case_by_record_type(
        {
            measure.record_type: bind_once(day_values, measure.compute).try_cast(
                measure.sql_type
            )
        }
    )


def aggregate_by_bucket(
    sample_array: Column, width: int, agg_fn: Callable[[Column], dict[str, Column]]
) -> Column:
    """Return an array with one struct per non-empty bucket, holding `recorded_time` and the fields from `agg_fn`."""
    if width <= 0 or DAY % width:
        raise ValueError(f"A bucket width must divide a day, got {width} seconds")
    return aggregate_by_key(
        sample_array,
        lambda sample: sample.second - sample.second % width,
        lambda start, bucket: struct_of(
            recorded_time=sample_time(start + width), **agg_fn(bucket)
        ),
    )


def bucketed_measures(
    measures: Sequence[str], width: int = HOUR, strict: bool = False
) -> Column:
    """Compute the given measures for each time bucket of a parsed payload. Buckets are hourly by default."""
    all_samples = samples(
        get_record_types(measures), strict, with_mets="avg_mets" in measures
    )
    return aggregate_by_bucket(
        all_samples, width, lambda bucket: compute_measures(bucket, measures)
    )


def hourly_measures(measures: Sequence[str]) -> Column:
    """Compute hourly `bucketed_measures` for a payload parsed with `by_hour`."""
    return _hourly_measures_with_fallback(tuple(measures))


def intraday_samples(payloads: DataFrame, loads: Loads = Loads.EVERY) -> DataFrame:
    """Return one typed row per sample for all five activity types, each in its source unit."""
    # Primitive arrays take far fewer bytes to shuffle than an array of structs.
    sample_arrays = bind_once(
        samples(ACTIVITY_TYPES, with_mets=True),
        lambda s: struct_of(
            second=s.second,
            value=s.value,
            mets=s.mets,
            header_date=F.col("header_date"),
        ),
    )
    daily_df = parse_samples(payloads, ACTIVITY_TYPES).digest(sample_arrays, loads)
    key_cols = ["subject_id", "record_type", "load_timestamp"]
    samples_df = daily_df.select(
        *key_cols, "header_date", F.inline(F.arrays_zip("second", "value", "mets"))
    )
    return samples_df.select(
        *key_cols,
        sample_time(F.col("second")).alias("sample_time"),
        F.col("value").cast(EXACT),
        "mets",
    )


def current_hours(
    payloads: DataFrame, measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Return one row per subject and hour from current payloads, with one column per measure."""
    record_types = get_record_types(measures)
    hourly_df = parse_samples(payloads, record_types, by_hour=True).unnest(
        hourly_measures(measures)
    )
    key_cols = ["subject_id", "recorded_time", "record_date"]
    if len(record_types) == 1:
        return hourly_df.select(*key_cols, *measures)
    return hourly_df.groupBy(*key_cols).agg(
        *[F.max(name).alias(name) for name in measures]
    )


def compute_bucket_statistics(payloads: DataFrame, width: int) -> DataFrame:
    """Compute count, sum, min, max and mean per activity type and `width`-second bucket from current payloads."""

    def compute_stats(bucket: Column) -> dict[str, Column]:
        return {
            "samples": F.size(bucket).cast("bigint"),
            "total": exact_sum(bucket.value).cast(EXACT_TOTAL_TYPE),
            "min_value": F.array_min(bucket.value).cast(EXACT),
            "max_value": F.array_max(bucket.value).cast(EXACT),
        }

    buckets = aggregate_by_bucket(
        non_null_samples(ACTIVITY_TYPES), width, compute_stats
    )
    stats_df = parse_samples(payloads, ACTIVITY_TYPES).unnest(buckets)
    mean = F.col("total").cast("double") / F.col("samples")
    return stats_df.drop("record_date", "load_timestamp").withColumn("mean_value", mean)


def pack_current_series(
    payloads: DataFrame, record_types: Sequence[str], valued_only: bool = True
) -> DataFrame:
    """Return one row per current payload, with its samples sorted by time in the `seconds` and `values` arrays.

    Joins use this packed format because it takes only twelve bytes per sample. `covers` is the
    payload's `sample_duration_seconds`.
    """
    packed = bind_once(
        F.sort_array(
            non_null_samples(record_types) if valued_only else samples(record_types)
        ),
        lambda s: struct_of(
            seconds=s.second,
            values=s.value.cast("array<double>"),
            covers=sample_duration_seconds(),
        ),
    )
    return parse_samples(payloads, record_types).digest(packed).drop("load_timestamp")


def unpack_series(series: DataFrame) -> DataFrame:
    """Explode the packed arrays into one row per sample with `second` and `value`."""
    exploded_df = series.select("*", F.posexplode("seconds").alias("index", "second"))
    return exploded_df.withColumn("value", F.get("values", F.col("index"))).drop(
        "index", "seconds", "values"
    )


def join_samples_to_spans(
    spans: DataFrame, series: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each half-open span to the subject's samples within it, adding `record_type` and `value`.

    Spans are equi-joined to the packed daily series on subject and date, so samples are never shuffled as rows.
    Two binary searches then slice each day to the span, so only matches are exploded. Every span of positive length
    also yields exactly one row with a null `value`, so spans without samples survive downstream aggregations.
    """
    first_day = F.col(start_col).cast("date")
    last_day = add_seconds(F.col(end_col), -1).cast("date")
    days = F.array_append(F.sequence(first_day, last_day), F.lit(None).cast("date"))
    midnight = F.col("day").cast("timestamp_ntz")
    span_days_df = (
        spans.where(F.col(start_col) < F.col(end_col))
        .withColumn("day", F.explode(days))
        .withColumns(
            {
                "low": seconds_between(midnight, F.col(start_col)),
                "high": seconds_between(midnight, F.col(end_col)),
            }
        )
    )
    packed_df = series.select(
        "subject_id",
        F.col("record_date").alias("day"),
        "record_type",
        "seconds",
        "values",
    )
    # Hint a sort-merge join: the packed series is far larger than the planner estimates from its compressed source.
    joined_df = span_days_df.join(
        packed_df.hint("merge"), ["subject_id", "day"], "left"
    )
    indexed_df = joined_df.withColumns(
        {
            bound: count_below(F.col("seconds"), F.col(bound))
            for bound in ("low", "high")
        }
    )
    values_in_span = F.slice("values", F.col("low") + 1, F.col("high") - F.col("low"))
    values = F.when(F.col("day").isNull(), F.array(F.lit(None))).otherwise(
        values_in_span
    )
    return indexed_df.select(
        *spans.columns, "record_type", F.explode(values).alias("value")
    )


@built_once
def _hourly_measures_with_fallback(measures: tuple[str, ...]) -> Column:
    def build_hour_struct(hour_text: Column, all_integers: bool) -> Column:
        raw_values = extract_numbers(
            hour_text,
            "value",
            zeros=not (all_integers and _SUM_MEASURES.issuperset(measures)),
        )
        typed_values = {
            name: raw_values.try_cast(f"array<{VALUE_TYPES[name]}>")
            for name in get_record_types(measures)
        }
        fields = {
            "value": (
                raw_values.cast("array<int>")
                if all_integers
                else case_by_record_type(typed_values)
            )
        }
        if "avg_mets" in measures:
            fields["mets"] = case_by_record_type(
                {
                    "calories": extract_numbers(hour_text, "mets").try_cast(
                        "array<smallint>"
                    )
                }
            )

        def compute_measure(name: str, hour_samples: Column) -> Column:
            measure = MEASURES[name]
            agg_fn = (
                _INTEGER_AGGREGATES.get(name, measure.compute)
                if all_integers
                else measure.compute
            )
            return case_by_record_type(
                {measure.record_type: agg_fn(hour_samples).try_cast(measure.sql_type)}
            )

        hour_end = sample_time((hour_of(hour_text) + 1) * HOUR)
        return bind_once(
            struct_of(**fields),
            lambda s: struct_of(
                recorded_time=hour_end, **{m: compute_measure(m, s) for m in measures}
            ),
        )

    def aggregate_hour(hour_text: Column) -> Column:
        return F.when(
            hour_text.contains("."), build_hour_struct(hour_text, all_integers=False)
        ).otherwise(build_hour_struct(hour_text, all_integers=True))

    fast_path = F.when(
        F.col("header_date").isNotNull(), F.transform("hour_texts", aggregate_hour)
    )
    return F.coalesce(fast_path, bucketed_measures(measures))


@built_once
def _elements_with_valid_time(strict: bool = False) -> Column:
    return filter_valid_times(dataset_elements(strict), strict)


@built_once
def _typed_samples(
    record_types: tuple[str, ...], strict: bool, with_mets: bool
) -> Column:
    def parse_elements(elements: Column) -> Column:
        values_by_type = {
            sql_type: parse_numeric_array(elements.value, sql_type, strict)
            for sql_type in {VALUE_TYPES[t] for t in record_types}
        }
        fields = {
            "second": F.transform(elements.time, second_of_day),
            "value": case_by_record_type(
                {name: values_by_type[VALUE_TYPES[name]] for name in record_types}
            ),
        }
        if with_mets:
            fields["mets"] = case_by_record_type(
                {"calories": parse_numeric_array(elements.mets, "smallint", strict)}
            )
        return F.arrays_zip(
            *[coalesce_to_empty(values).alias(name) for name, values in fields.items()]
        )

    return bind_once(_elements_with_valid_time(strict), parse_elements)
