"""Split an activity body's dataset into hourly text chunks, which is much cheaper than parsing every sample.

This fast path only applies to *canonical* datasets: hours are ascending and every element uses the standard device
format, with a valid time and unsigned numbers. Any other dataset is left in the body for the JSON parser.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import bind_once, struct_of
from pulsehouse.functions.reuse import built_once

_DATASET_KEY = '"dataset":'
# Allow at most seven integer digits, so that values fit every type they are cast to.
_NUMBER_PATTERN = r"(?:0|[1-9][0-9]{0,6}+)(?:\.[0-9]++)?+"
_LEADING_FIELDS_PATTERN = (
    rf'(?:level": ?+{_NUMBER_PATTERN}, ?+")?+(?:mets": ?+{_NUMBER_PATTERN}, ?+")?+'
)


def _element_pattern(hour_pattern: str) -> str:
    return rf'\{{"{_LEADING_FIELDS_PATTERN}time": ?+"{hour_pattern}:[0-5][0-9]:[0-5][0-9]", ?+"value": ?+{_NUMBER_PATTERN}\}}'


# Matches one hour's elements and the preceding bracket or comma. Each match starts where the previous one ended.
_HOUR_PATTERN = (
    r"\G(?:\A ?+\[|(?!\A), ?+)"
    + _element_pattern("([01][0-9]|2[0-3])")
    + "(?:, ?+"
    + _element_pattern(r"\1")
    + ")*+"
)


@built_once
def cut_out_hours(column: str) -> Column:
    """Extract the hourly chunks of a body's first dataset into a struct of `rest`, `seal` and `hours`.

    `hours` holds the chunks. `rest` is the body with the chunks replaced by one placeholder element whose time is
    the sentinel value `seal`. The replacement does not change whether the body is well-formed JSON. If the dataset
    is not canonical, `rest` is the whole body and the other fields are null.
    """
    body = F.col(column)

    def strip_prefix(text: Column, prefix: Column) -> Column:
        return F.substr(text.cast("binary"), F.octet_length(prefix) + 1).cast("string")

    def build_split(prefix: Column, dataset: Column, chunks: Column) -> Column:
        suffix = strip_prefix(dataset, F.concat_ws("", chunks))
        sentinel = F.xxhash64(body).cast("string")
        is_ascending = bind_once(
            F.transform(chunks, hour_of),
            lambda hours: hours == F.sort_array(F.array_distinct(hours)),
        )
        rest = F.concat(prefix, F.lit('[{"time":"'), sentinel, F.lit('"}'), suffix)
        return F.when(
            (F.size(chunks) > 0) & suffix.startswith("]") & is_ascending,
            struct_of(rest=rest, seal=sentinel, hours=chunks),
        )

    def split_after_prefix(prefix: Column) -> Column:
        return bind_once(
            strip_prefix(body, prefix),
            lambda dataset: bind_once(
                F.regexp_extract_all(dataset, F.lit(_HOUR_PATTERN), 0),
                lambda chunks: build_split(prefix, dataset, chunks),
            ),
        )

    fallback = struct_of(
        rest=body,
        seal=F.lit(None).cast("string"),
        hours=F.lit(None).cast("array<string>"),
    )
    return F.coalesce(
        bind_once(
            F.concat(F.substring_index(body, _DATASET_KEY, 1), F.lit(_DATASET_KEY)),
            split_after_prefix,
        ),
        fallback,
    )


def get_extracted_hours(split_body: Column, dataset: Column) -> Column:
    """Return the hourly chunks of `split_body` if they were extracted from the parsed `dataset`.

    Returns null if nothing was extracted or the chunks came from another JSON field. The sentinel is a hash of the
    body, so the input cannot spoof it.
    """
    return F.when(F.get(dataset, 0).time == split_body.seal, split_body.hours)


def hour_of(text: Column) -> Column:
    """Return the hour of day (0-23) of an hourly chunk."""
    return F.regexp_extract(text, r'time": ?+"(..)', 1).cast("int")


def extract_numbers(text: Column, field_name: str, zeros: bool = True) -> Column:
    """Extract the values of `field_name` from an hourly chunk as raw strings.

    If `zeros` is False, a `value` written as 0 is skipped unless it is the last one in the chunk.
    """
    zero_filter = "" if zeros else r"(?!0\},)"
    return F.regexp_extract_all(
        text, F.lit(f'"{field_name}": ?+{zero_filter}([0-9.]++)')
    )
