"""Detect schema drift by profiling every JSON path and value type in the payload bodies."""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.json_text import blank_string_values
from pulsehouse.sources.payloads import PAYLOAD_KEY, filter_valid_payloads

_JSON_TYPE_NAMES = {
    tuple: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}

_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*+"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+){_NUMBER_PATTERN}'


def profile_payload_schemas(payloads: DataFrame) -> DataFrame:
    """Count valid payloads per record type, JSON path and value type, with first and last seen timestamps.

    Each body is reduced to its `json_skeleton` during the scan, and payloads are grouped by skeleton. Built-in
    functions cannot traverse paths of arbitrary depth, so the few distinct skeletons are traversed in a pandas UDF.
    """
    schema_entries = F.pandas_udf(
        _extract_schema_entries, "array<struct<path string, kind string>>"
    )("skeleton")
    first_seen_col = "first_seen_at"
    last_seen_col = "last_seen_at"
    return (
        filter_valid_payloads(payloads)
        .select(*PAYLOAD_KEY, json_skeleton("load_json").alias("skeleton"))
        .distinct()
        .groupBy("record_type", "skeleton")
        .agg(
            F.count("*").alias("payloads"),
            F.min("load_timestamp").alias(first_seen_col),
            F.max("load_timestamp").alias(last_seen_col),
        )
        .select(
            "record_type",
            "payloads",
            first_seen_col,
            last_seen_col,
            F.inline(schema_entries),
        )
        .groupBy("record_type", "path", "kind")
        .agg(
            F.sum("payloads").alias("payloads"),
            F.min(first_seen_col).alias(first_seen_col),
            F.max(last_seen_col).alias(last_seen_col),
        )
    )


def json_skeleton(column: str) -> Column:
    """Reduce a well-formed JSON document to a compact one with the same paths and value types.

    Consecutive small objects with the same keys and types are collapsed to the first, so a day of samples
    becomes a single sample. Every string value is then emptied and every number is replaced with 0.
    """
    collapsed_sql = (
        f"regexp_replace({column}, r'{_similar_objects_pattern(most_members=4)}', '$1')"
    )
    return F.regexp_replace(
        F.expr(blank_string_values(collapsed_sql)), _NEXT_NUMBER_PATTERN, "$1 0"
    )


def _similar_objects_pattern(most_members: int) -> str:
    """Build a regex that matches consecutive objects with the same keys and types, capturing the first as group 1.

    A backreference to an unmatched group always fails, which forces the value types to agree.
    """
    first_pattern, repeat_pattern = "", ""
    for member_index in range(most_members):
        key_group, quote_group, number_group, absent_group = range(
            2 + 4 * member_index, 6 + 4 * member_index
        )
        comma = "," if member_index else ""
        first_pattern += rf'(?:({comma}\s*+"\w++"\s*+:\s*+)(?:(")[^"\\]*+"|(){_NUMBER_PATTERN})|{"" if member_index else "(?!)"}())'
        repeat_pattern += rf'(?:\{key_group}(?:\{quote_group}[^"\\]*+"|\{number_group}{_NUMBER_PATTERN})|\{absent_group})'
    return rf"(\{{{first_pattern}\s*+\}})(?:\s*+,\s*+\{{{repeat_pattern}\s*+\}})++"


def _extract_schema_entries(skeletons: pd.Series) -> pd.Series:
    return skeletons.map(_collect_path_types)


def _collect_path_types(document: str) -> list[dict[str, str]]:
    """Return the distinct paths and value types below a document's root.

    Objects are parsed as key-value pairs so that every occurrence of a duplicate key is included.
    """
    path_types = set()
    stack = [("$", json.loads(document, object_pairs_hook=tuple))]
    while stack:
        path, value = stack.pop()
        path_types.add((path, _JSON_TYPE_NAMES[type(value)]))
        if isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
        elif isinstance(value, tuple):
            stack += [(f"{path}.{key}", member) for key, member in value]
    return [
        {"path": path, "kind": json_type}
        for path, json_type in path_types - {("$", "object")}
    ]
