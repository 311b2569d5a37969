"""Parse exported form listings into responses.

A listing is a full snapshot of a subject's responses to date. It is *usable* if it is a single well-formed JSON
object with a `responses` array. A *response* is an element of that array with a parseable submit time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from pulsehouse.functions.arrays import (
    bind_once,
    coalesce_to_empty,
    optimization_barrier,
    struct_of,
)
from pulsehouse.functions.json_text import has_bare_fraction, parse_object, record
from pulsehouse.functions.leaves import parse_leaf
from pulsehouse.functions.reuse import built_once

LISTING_KEY = ("subject_id", "exported_at")

_ANSWERS_SCHEMA = MapType(
    StringType(),
    record("questionId", textAnswers=record(answers=ArrayType(record("value")))),
)
_LISTING_SCHEMA = record(
    responses=ArrayType(
        record("responseId", "lastSubmittedTime", answers=_ANSWERS_SCHEMA)
    )
)
_MINIMAL_LISTING_SCHEMA = record(responses=ArrayType(record("lastSubmittedTime")))


def validate_listings(listings: DataFrame) -> DataFrame:
    """Add the `reason` and `last_submit` columns in a single parse, without decoding any answers.

    `reason` is 'bad_json' or 'no_responses', or null for a usable listing. `last_submit` is the latest submit time.
    """

    def validate(parsed: Column) -> Column:
        submit_times = F.transform(
            parsed.responses.lastSubmittedTime,
            lambda time: parse_leaf(time, "timestamp_ltz"),
        )
        reason = F.when(parsed.isNull(), "bad_json").when(
            parsed.responses.isNull(), "no_responses"
        )
        return F.array(struct_of(reason=reason, last_submit=F.array_max(submit_times)))

    return listings.select(
        "*",
        F.inline(
            bind_once(parse_object("listing_json", _MINIMAL_LISTING_SCHEMA), validate)
        ),
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest usable listing for each subject, by `exported_at`.

    Most listings are superseded, so they are only validated here. Answers are decoded later, for the latest only.
    """
    return (
        validate_listings(listings)
        .where(F.col("reason").isNull())
        .groupBy("subject_id")
        .agg(
            F.max("exported_at").alias("exported_at"),
            F.max_by("listing_json", "exported_at").alias("listing_json"),
        )
    )


def read_responses(listings: DataFrame) -> DataFrame:
    """Return one row per response in each listing row, with the same columns as `explode_listing_elements`."""
    return explode_listing_elements(listings).where(F.col("submitted_at").isNotNull())


def explode_listing_elements(listings: DataFrame) -> DataFrame:
    """Explode the `responses` array of each usable listing. An empty array yields one row with null response columns.

    `listing_json` is replaced by `response_pos`, `response_id`, `submitted_at` and `answers`, a map from the
    ID of each answered question to its values.
    """
    passthrough_cols = [name for name in listings.columns if name != "listing_json"]
    elements = parse_object(
        "listing_json", _LISTING_SCHEMA, has_bare_fraction("listing_json")
    ).responses
    usable_df = listings.select(
        *passthrough_cols, optimization_barrier(elements).alias("elements")
    ).dropna(subset="elements")
    exploded_df = usable_df.select(
        *passthrough_cols,
        F.posexplode_outer("elements").alias("response_pos", "element")
    )
    return exploded_df.withColumns(_element_columns()).drop("element")


@built_once
def _element_columns() -> dict[str, Column]:
    element = F.col("element")
    return {
        "response_id": element.responseId,
        "submitted_at": parse_leaf(element.lastSubmittedTime, "timestamp_ltz"),
        "answers": _answers_by_question(element.answers),
    }


def _answers_by_question(answers: Column) -> Column:
    """Re-key the answers by their nested `questionId`, keeping the last non-empty entry for duplicate IDs."""
    pairs = F.transform(
        coalesce_to_empty(F.map_values(answers)),
        lambda e: struct_of(id=e.questionId, texts=e.textAnswers.answers.value),
    )
    answered_pairs = F.filter(
        pairs, lambda pair: pair.id.isNotNull() & (F.size(pair.texts) > 0)
    )
    return bind_once(
        F.reverse(answered_pairs),
        lambda reversed_pairs: F.map_from_entries(
            F.filter(
                reversed_pairs,
                lambda pair, i: F.array_position(reversed_pairs.id, pair.id) == i + 1,
            )
        ),
    )
