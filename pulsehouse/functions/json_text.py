"""Strict JSON parsing against a declared schema whose leaf fields are all strings.

`from_json` alone is too lenient about syntax (it ignores anything after the first value) and too
strict about structure (one mismatched element nulls out a whole array). `parse_object` fixes both, and
still parses a document that conforms to the schema only once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"

# Group 1 captures everything up to the next unquoted number with a fraction or exponent; group 2 captures that number.
_NEXT_FRACTION_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)

# Matches either a key with its colon, or a string value, capturing its two quotes but not its content.
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")'
)


def record(*string_fields: str, **nested_fields: DataType) -> StructType:
    """Build the schema of a JSON object with the given string fields and nested fields."""
    field_types = dict.fromkeys(string_fields, StringType()) | nested_fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def has_long_number(column: str) -> str:
    """Return a SQL predicate for whether a document may contain a number that exceeds double precision."""
    return (
        rf"(contains({column}, '.') AND {column} RLIKE r'\.[0-9]++(?<=[0-9.]{{17}})')"
    )


def has_bare_fraction(column: str) -> str:
    """Return a SQL predicate for whether a document may contain an unquoted decimal, whose formatting a double loses."""
    return rf"""({column} RLIKE r'"\s*+:\s*+-?[0-9]++[.eE]')"""


def parse_object(
    column: str, schema: StructType, verbatim_if: str | None = None
) -> Column:
    """Parse a string column, returning null unless it is exactly one well-formed JSON object.

    A field or element that does not match the schema becomes null without affecting its siblings. Spark
    parses unquoted decimals as doubles; in rows that match the SQL predicate `verbatim_if` they are
    quoted first to preserve their original text.
    """
    return F.expr(parse_object_sql(column, schema, verbatim_if))


def parse_object_sql(
    column: str, schema: StructType, verbatim_if: str | None = None
) -> str:
    """Return the SQL expression for `parse_object`."""
    json_expr = column
    if verbatim_if is not None:
        json_expr = f"""if({verbatim_if}, regexp_replace({column}, r'{_NEXT_FRACTION_PATTERN}', '$1"$2"'), {column})"""
    fallback = f"if({_parse_single_pass(column, column, record('any'))} IS NULL, NULL, {_parse_by_level(json_expr, schema)})"
    return f"coalesce({_parse_single_pass(column, json_expr, schema)}, {fallback})"


def is_object(column: str) -> Column:
    """Return whether a string column is exactly one well-formed JSON object."""
    return F.expr(f"{_parse_single_pass(column, column, record('any'))} IS NOT NULL")


def blank_string_values(json_expr: str) -> str:
    """Return SQL that empties every string value in a well-formed document, leaving keys unchanged."""
    return f"regexp_replace({json_expr}, r'{_KEY_OR_STRING_PATTERN}', '$1$2$3')"


def _parse_single_pass(column: str, json_expr: str, schema: StructType) -> str:
    """Return SQL that parses `json_expr` in one pass, inside an envelope that forces the parser to consume all of it.

    The document is placed between two sentinel objects that hold its hash. A document that closes or reopens the
    envelope drops one of the sentinels, and cannot forge a replacement.
    """
    sentinel = f"""concat('{{"seal":"', xxhash64({column}), '"}}')"""
    envelope_json = f"""concat('{{"items":[', {sentinel}, ',', {json_expr}, ',', {sentinel}, ']}}')"""
    parsed_envelope = _from_json(
        envelope_json,
        record("corrupt", items=ArrayType(StructType([*schema, *record("seal")]))),
    )
    sentinels_match = f"get(e.items, 0).seal = string(xxhash64({column})) AND get(e.items, 2).seal = get(e.items, 0).seal"
    is_valid = f"e.corrupt IS NULL AND size(e.items) = 3 AND {sentinels_match} AND get(e.items, 1) IS NOT NULL"
    fields = ", ".join(f"'{name}', get(e.items, 1).`{name}`" for name in schema.names)
    # As in `arrays.bind_once`, aggregating an empty array binds the envelope to a variable so it is parsed only once.
    return f"aggregate(array(), {parsed_envelope}, (e, _) -> e, e -> if({is_valid}, named_struct({fields}), NULL))"


def _parse_by_level(json_expr: str, schema: DataType) -> str:
    """Return SQL that parses one nesting level at a time, so a schema mismatch nulls only the offending value."""
    if isinstance(schema, StringType):
        return json_expr
    children = _from_json(json_expr, _shallow_schema(schema))
    if schema == _shallow_schema(schema):
        return children
    # Read as a string, an object or array looks the same as a string containing its JSON. Each branch disambiguates them.
    if isinstance(schema, ArrayType):
        blanked_elements = _from_json(
            blank_string_values(json_expr), _shallow_schema(schema)
        )
        elements = f"zip_with({children}, {blanked_elements}, (part, kind) -> if(kind = '', NULL, part))"
        return f"transform({elements}, item -> {_parse_by_level('item', schema.elementType)})"
    if isinstance(schema, MapType):
        non_string_keys = f"map_keys(map_filter({_from_json(blank_string_values(json_expr), _shallow_schema(schema))}, (_, v) -> v != ''))"
        null_out_strings = "transform_values(parts, (key, part) -> if(array_contains(others, key), part, NULL))"
        values = f"zip_with(array({children}), array({non_string_keys}), (parts, others) -> {null_out_strings})[0]"
        return f"transform_values({values}, (_, item) -> {_parse_by_level('item', schema.valueType)})"
    typed_children = _from_json(
        json_expr,
        record(**{field.name: _shallow_schema(field.dataType) for field in schema}),
    )
    field_exprs = {
        name: f"if(shapes.`{name}` IS NULL, NULL, members.`{name}`)"
        for name in schema.names
    }
    fields = ", ".join(
        f"'{field.name}', {_parse_by_level(field_exprs[field.name], field.dataType)}"
        for field in schema
    )
    return f"zip_with(array({children}), array({typed_children}), (members, shapes) -> named_struct({fields}))[0]"


def _shallow_schema(schema: DataType) -> DataType:
    """Return `schema` with its array elements, map values or struct fields typed as strings."""
    if isinstance(schema, ArrayType):
        return ArrayType(StringType())
    if isinstance(schema, MapType):
        return MapType(StringType(), StringType())
    return record(*schema.names) if isinstance(schema, StructType) else schema


def _from_json(json_expr: str, schema: DataType) -> str:
    return f"from_json({json_expr}, '{schema.json()}', {_STRICT_JSON_OPTIONS})"
