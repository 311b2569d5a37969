"""Decode nested questionnaire answers into typed columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.clock import local_date
from pulsehouse.functions.leaves import parse_leaf
from pulsehouse.functions.reuse import built_once
from pulsehouse.operators.ordered import keep_latest_per_key
from pulsehouse.settings import MEALS_QUESTION, QUESTIONS, MIN_RESPONSE_TIME, STUDY_ZONE
from pulsehouse.sources.listings import LISTING_KEY, get_latest_listings, read_responses

ANSWER_TYPES = {
    "motivated_level": "smallint",
    "happiness_level": "smallint",
    "tiredness_level": "smallint",
    "breakfast_yday": "boolean",
    "lunch_yday": "boolean",
    "snack_amount_yday": "smallint",
    "minutes_assignments_yday": "smallint",
    "minutes_self_study_yday": "smallint",
    "minutes_job_hunting_yday": "smallint",
    "minutes_exercises_yday": "smallint",
}
ANSWER_COLUMNS = tuple(ANSWER_TYPES)
ANSWERS_DDL = ", ".join(f"{name} {sql_type}" for name, sql_type in ANSWER_TYPES.items())


@dataclass(frozen=True)
class FormRules:
    """Configuration for building questionnaire rows."""

    questions: Mapping[str, str] = field(default_factory=lambda: QUESTIONS)
    """Maps question IDs to names. A copy of the form uses different IDs for the same nine names."""
    zone: str = STUDY_ZONE
    floor: datetime = MIN_RESPONSE_TIME
    carry_forward: bool = True
    """Forward-fill a loaded response's skipped questions from the response loaded just before it."""
    strict: bool = False
    """Fail on a malformed answer instead of parsing it as null."""


DEFAULT_FORM_RULES = FormRules()


def decode_answers(
    responses: DataFrame,
    rules: FormRules = DEFAULT_FORM_RULES,
    forward_fill: bool = False,
) -> DataFrame:
    """Replace `answers` with `recorded_date` and the ten typed answer columns.

    With `forward_fill`, an unanswered question takes the most recent preceding answer in the same
    listing. Raw text is filled before parsing, so a malformed answer propagates as null.
    """
    raw_answers = {
        name: F.col("answers")[question_id]
        for question_id, name in rules.questions.items()
    }
    if forward_fill:
        listing_window = Window.partitionBy(*LISTING_KEY).orderBy("response_pos")
        fill_window = listing_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        raw_answers = {
            name: F.last(answer, ignorenulls=True).over(fill_window)
            for name, answer in raw_answers.items()
        }
    typed_cols = {
        "recorded_date": local_date(F.col("submitted_at"), rules.zone),
        **_typed_answers(rules.strict),
    }
    passthrough_cols = [name for name in responses.columns if name != "answers"]
    return (
        responses.withColumns(raw_answers)
        .withColumns(typed_cols)
        .select(*passthrough_cols, *typed_cols)
    )


def get_current_responses(
    listings: DataFrame, rules: FormRules = DEFAULT_FORM_RULES
) -> DataFrame:
    """Return one typed row per response in each subject's latest listing. Skipped questions remain null."""
    return decode_answers(read_responses(get_latest_listings(listings)), rules).drop(
        "exported_at"
    )


def daily_responses(listings: DataFrame) -> DataFrame:
    """Return the answers from the latest response for each subject and date."""
    key_cols = ["subject_id", "recorded_date"]
    return keep_latest_per_key(
        get_current_responses(listings), key_cols, ["submitted_at", "response_pos"]
    ).select(*key_cols, *ANSWER_COLUMNS)


@built_once
def _typed_answers(strict: bool) -> dict[str, Column]:
    """Build the typed answer columns from one array column of raw values per question."""
    meals = _decode_meals(F.col(MEALS_QUESTION))
    return {
        name: (
            meals[name]
            if name in meals
            else parse_leaf(F.get(name, 0), sql_type, strict)
        )
        for name, sql_type in ANSWER_TYPES.items()
    }


def _decode_meals(selections: Column) -> dict[str, Column]:
    """Decode the meal checkboxes. Two selections mean both meals; otherwise the first is "Breakfast" or counts as lunch."""
    both_selected = F.size(selections) == 2
    breakfast_first = F.get(selections, 0).eqNullSafe("Breakfast")
    return {
        "breakfast_yday": F.when(
            selections.isNotNull(), both_selected | breakfast_first
        ),
        "lunch_yday": F.when(selections.isNotNull(), both_selected | ~breakfast_first),
    }
