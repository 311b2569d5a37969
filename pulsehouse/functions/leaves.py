"""Validate JSON leaf values and cast them from strings to typed values.

A leaf is valid if it matches the exact format of its type and is within that type's range. Spark's casts
accept far more ('2023-3-1 x' as a date, full-width digits as a decimal), so each cast is guarded by a regex.
An invalid leaf becomes null, or fails the job if `strict` is set.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import bind_once
from pulsehouse.functions.clock import HOUR, MINUTE

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_INTEGER_PATTERN = r" *+[+-]?+[0-9]++ *+"
_TYPE_PATTERNS = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "decimal": r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)? *+",
    "boolean": r"(?:true|false)",
    "date": _DATE_PATTERN,
    "time": _TIME_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN}T{_TIME_PATTERN}\.000",
    "timestamp_ltz": rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]+)?Z",
}

# If the exponent exceeds a number's length by this margin, the number rounds to 0 or overflows every decimal type,
# unless all its digits are 0. These values bypass the cast, which would otherwise compute that power of ten.
_EXPONENT_MARGIN = 40
_EXPONENT_PATTERN = r"[eE][+-]?([0-9]+)"
_UNDERFLOW_PATTERN = r"\A[^1-9]*[eE]|[eE]-"


def parse_leaf(raw_value: Column, sql_type: str, strict: bool = False) -> Column:
    """Parse a leaf as `sql_type`. Decimals are rounded to their scale, with ties away from zero."""
    pattern = _TYPE_PATTERNS[sql_type.partition("(")[0]]
    castable = raw_value
    if pattern is _TYPE_PATTERNS["decimal"]:
        has_extreme_exponent = (
            F.regexp_extract(raw_value, _EXPONENT_PATTERN, 1).try_cast("double")
            > F.length(raw_value) + _EXPONENT_MARGIN
        )
        castable = F.when(
            has_extreme_exponent, F.when(raw_value.rlike(_UNDERFLOW_PATTERN), "0")
        ).otherwise(raw_value)
    return _validated_cast(
        raw_value, pattern, castable.try_cast(sql_type), sql_type, strict
    )


def parse_leaf_sql(raw_expr: str, sql_type: str) -> str:
    """Return the SQL for a non-strict `parse_leaf`. A `time` leaf is validated as HH:MM:SS and stays a string."""
    pattern = _TYPE_PATTERNS[sql_type.partition("(")[0]]
    castable = raw_expr
    if pattern is _TYPE_PATTERNS["decimal"]:
        has_extreme_exponent = f"try_cast(regexp_extract({raw_expr}, r'{_EXPONENT_PATTERN}') AS double) > length({raw_expr}) + {_EXPONENT_MARGIN}"
        castable = f"if({has_extreme_exponent}, if({raw_expr} RLIKE r'{_UNDERFLOW_PATTERN}', '0', NULL), {raw_expr})"
    converted = (
        raw_expr if sql_type == "time" else f"try_cast({castable} AS {sql_type})"
    )
    return rf"if({raw_expr} RLIKE r'\A{pattern}\z', {converted}, NULL)"


def parse_numeric_array(
    raw_values: Column, sql_type: str, strict: bool = False
) -> Column:
    """Parse an array of numeric leaves.

    The cast alone is correct for values made of only digits and decimal points, so a single check on the
    concatenated values lets most arrays skip the per-element regex match.
    """

    def parse_elements(leaves: Column) -> Column:
        parsed_per_element = F.transform(
            leaves, lambda leaf: parse_leaf(leaf, sql_type, strict)
        )
        is_plain_numeric = F.concat_ws("", leaves).rlike(r"\A[0-9.]*\z")
        return (
            parsed_per_element
            if strict
            else F.when(
                is_plain_numeric, leaves.try_cast(f"array<{sql_type}>")
            ).otherwise(parsed_per_element)
        )

    return bind_once(raw_values, parse_elements)


def filter_valid_times(elements: Column, strict: bool = False) -> Column:
    """Filter an array to the structs whose `time` is HH:MM:SS. A fully valid array needs only one regex match."""

    def filter_items(items: Column) -> Column:
        all_valid = bind_once(
            F.array_join(items.time, ",", ""),
            lambda joined: (F.octet_length(joined) == F.size(items) * 9 - 1)
            & joined.rlike(rf"\A{_TIME_PATTERN}(?:,{_TIME_PATTERN})*+\z"),
        )
        valid_items = F.filter(
            items,
            lambda item: _validated_cast(
                item.time, _TIME_PATTERN, item.time, "time", strict
            ).isNotNull(),
        )
        return F.when(all_valid, items).otherwise(valid_items)

    return bind_once(elements, filter_items)


def second_of_day(readable_time: Column) -> Column:
    """Convert a time already validated by `filter_valid_times` to seconds after midnight."""
    hours, minutes, seconds = (
        F.substring(readable_time, start, 2).cast("int") for start in (1, 4, 7)
    )
    return hours * HOUR + minutes * MINUTE + seconds


def _validated_cast(
    raw_value: Column, pattern: str, converted: Column, type_name: str, strict: bool
) -> Column:
    value = F.when(raw_value.rlike(rf"\A{pattern}\z"), converted)
    if not strict:
        return value
    error = F.raise_error(F.concat(F.lit(f"Unreadable {type_name}: "), raw_value))
    return F.coalesce(value, F.when(raw_value.isNotNull(), error))
