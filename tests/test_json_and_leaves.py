"""Test strict JSON parsing and type conversion of leaf values. The malformed inputs are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from pulsehouse.functions.json_text import (
    has_bare_fraction,
    has_long_number,
    is_object,
    parse_object,
    record,
)
from pulsehouse.functions.leaves import (
    parse_leaf,
    parse_leaf_sql,
    parse_numeric_array,
    second_of_day,
    filter_valid_times,
)
from tests.builders import instant, parse_local_time

SCHEMA = record("a", items=ArrayType(record("x")))


def evaluate_column(spark, column, inputs, sql_type="string"):
    df = spark.createDataFrame(
        list(enumerate(inputs)), f"position int, text {sql_type}"
    )
    return (
        df.orderBy("position")
        .select(column.alias("value"))
        .toArrow()["value"]
        .to_pylist()
    )


def test_accepts_only_a_single_well_formed_json_object(spark):
    valid_documents = [
        "{}",
        ' {"a": 1}\n',
        '{"a": 1, "a": 2}',
        '{"corrupt": "x", "closed": 1}',
        '{"items": 5}',
    ]
    invalid_documents = [
        *[
            None,
            "",
            "null",
            "[]",
            "[{}]",
            '"{}"',
            "{",
            "{} x",
            "{}{}",
            "{},{}",
            "{},null",
            '{}],"b":[{}',
        ],
        *[
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 01.5}',
            '{"a": 1.}',
            '{"a": 1,}',
        ],
        *['{"z": "\\q"}', '{"z": "\t"}'],
        '{"a": 1.5, 2.5: 1}',
        *[
            '{},null],"closed":""} <html>',
            '{}],"items":[{}',
            '{}],"items":[{},{}',
            '{},{"seal":"0"}]} x',
        ],
    ]
    expected = [True] * len(valid_documents) + [False] * len(invalid_documents)
    assert (
        evaluate_column(spark, is_object("text"), valid_documents + invalid_documents)
        == expected
    )
    assert (
        evaluate_column(
            spark,
            parse_object("text", SCHEMA, has_bare_fraction("text")).isNotNull(),
            valid_documents + invalid_documents,
        )
        == expected
    )


def test_schema_mismatch_nulls_only_the_affected_element(spark):
    (parsed,) = evaluate_column(
        spark,
        parse_object("text", SCHEMA),
        ['{"items": [{"x": 1}, 5, [], {"x": "2"}], "a": true}'],
    )
    assert parsed["a"] == "true"
    assert [item and item["x"] for item in parsed["items"]] == ["1", None, None, "2"]


def test_json_encoded_string_is_not_parsed_as_object(spark):
    schema = record(
        items=ArrayType(record("x")), named=MapType(StringType(), record("x"))
    )
    nested_object = {"x": '{"x": 1}'}
    encoded_object = json.dumps({"x": 100})
    document = json.dumps(
        {
            "items": [nested_object, encoded_object],
            "named": {"a": encoded_object, 'b":"': nested_object},
        }
    )
    (parsed,) = evaluate_column(spark, parse_object("text", schema), [document])
    assert [item and item["x"] for item in parsed["items"]] == [
        nested_object["x"],
        None,
    ]
    assert [(key, item and item["x"]) for key, item in parsed["named"]] == [
        ("a", None),
        ('b":"', nested_object["x"]),
    ]


def test_number_literals_can_be_preserved_verbatim(spark):
    literal_documents = [
        '{"b": "\\":1.50", "a": 1.50}',
        '{"a": -1E2}',
        '{"b": 1.5, "a": ":2.50,"}',
    ]
    verbatim_col = parse_object("text", SCHEMA, has_bare_fraction("text")).a
    assert evaluate_column(spark, verbatim_col, literal_documents) == [
        "1.50",
        "-1E2",
        ":2.50,",
    ]
    long_numbers = ["1.000499999999999999999", "1234567890.123456789"]
    documents = [
        f'{{"items": [{"0," * 50_000}0], "a": {number}}}' for number in long_numbers
    ]
    assert (
        evaluate_column(
            spark, parse_object("text", SCHEMA, has_long_number("text")).a, documents
        )
        == long_numbers
    )


@pytest.mark.parametrize(
    ("sql_type", "readable", "unreadable"),
    [
        (
            "smallint",
            {" 3 ": 3, "-5": -5, "+007": 7},
            ["1.5", "3.0", "40000", "３０", "about 30", "", "3\n", "1e1"],
        ),
        (
            "decimal(10,3)",
            {
                "1.0005": Decimal("1.001"),
                "-1.0005": Decimal("-1.001"),
                "5E-4": Decimal("0.001"),
                ".5": Decimal("0.5"),
            },
            ["1,5", "1e7", "NaN", "1.2.3", "１.5", "1e999999999", "1f", ".", "..e-99"],
        ),
        (
            "decimal(28,18)",
            {
                "1e-99999": 0,
                "-1e-99999999999": 0,
                "0.0e99999": 0,
                f"1{'0' * 10_000}e-10000": 1,
            },
            ["1e99", "1e"],
        ),
        ("boolean", {"true": True, "false": False}, ["TRUE", "1", "t"]),
        (
            "date",
            {"2023-03-01": date(2023, 3, 1)},
            ["2023-3-1", "2023-02-30", "2023-03-01 ", "2023-03-01T00:00"],
        ),
        (
            "timestamp_ntz",
            {"2023-03-12T02:30:00.000": parse_local_time("03-12 02:30")},
            ["2023-03-12T24:00:00.000", "2023-03-12"],
        ),
        (
            "timestamp_ltz",
            {"2023-03-12T02:30:00Z": instant("03-12 02:30")},
            ["2023-03-12T02:30:00", "pending"],
        ),
    ],
)
def test_parse_leaf_requires_exact_format_for_type(
    spark, sql_type, readable, unreadable
):
    values = evaluate_column(
        spark, parse_leaf(F.col("text"), sql_type), [*readable, *unreadable]
    )
    assert values == [*readable.values(), *[None] * len(unreadable)]
    assert (
        evaluate_column(
            spark, F.expr(parse_leaf_sql("text", sql_type)), [*readable, *unreadable]
        )
        == values
    )


def test_strict_mode_raises_on_unparseable_values_but_allows_nulls(spark):
    strict_col = parse_leaf(F.col("text"), "int", strict=True)
    assert evaluate_column(spark, strict_col, ["3", None]) == [3, None]
    with pytest.raises(SparkRuntimeException, match="Unreadable int: 3.5"):
        spark.createDataFrame([("3.5",)], "text string").select(strict_col).collect()


def test_parse_numeric_array_matches_elementwise_parsing(spark):
    arrays = [["1", "3.5", "", None, "99999999999"], ["1", "３", " -2"], []]
    assert evaluate_column(
        spark, parse_numeric_array(F.col("text"), "int"), arrays, "array<string>"
    ) == [
        [1, None, None, None, None],
        [1, None, -2],
        [],
    ]


def test_filter_valid_times_drops_elements_with_invalid_time(spark):
    full_day_times = [
        f"{second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"
        for second in range(86_400)
    ]
    datasets = [
        full_day_times,
        ["01:00:00,02:00:00"],
        ["01:01:01", None, "24:00:00"],
        ["01:00:00,02:00:00", None],
        [],
    ]
    seconds_col = F.transform(filter_valid_times(F.col("text")).time, second_of_day)
    elements = [[(time,) for time in times] for times in datasets]
    assert evaluate_column(
        spark, seconds_col, elements, "array<struct<time:string>>"
    ) == [list(range(86_400)), [], [3661], [], []]
