"""Reports based only on questionnaire answers."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import struct_of
from pulsehouse.functions.clock import DAY, MINUTE, week_start
from pulsehouse.functions.leaves import parse_leaf
from pulsehouse.settings import QUESTIONS
from pulsehouse.sources.listings import get_latest_listings, read_responses
from pulsehouse.staging.questionnaire import (
    ANSWER_COLUMNS,
    daily_responses,
    decode_answers,
)

_HABIT_DURATION_COLUMNS = (
    "minutes_assignments",
    "minutes_self_study",
    "minutes_job_hunting",
    "minutes_exercises",
)


def validate_answers(listings: DataFrame, questions: DataFrame) -> DataFrame:
    """Validate every answer value in the latest listings against the form definition."""
    response_key = ["subject_id", "response_pos"]
    answer_values = (
        read_responses(get_latest_listings(listings))
        .select(*response_key, F.explode("answers").alias("question_id", "texts"))
        .select(
            *response_key,
            "question_id",
            F.posexplode("texts").alias("value_pos", "answer_text"),
        )
    )
    numeric_value = parse_leaf(F.col("answer_text"), "smallint")
    status = (
        F.when(F.col("question_name").isNull(), "unknown_question")
        .when(F.col("kind") == "checkbox", "ok")
        .when(numeric_value.isNull(), "unreadable")
        .when(
            (numeric_value < F.col("min_value")) | (numeric_value > F.col("max_value")),
            "out_of_range",
        )
        .otherwise("ok")
    )
    return answer_values.join(questions, "question_id", "left").select(
        *response_key,
        "question_id",
        "value_pos",
        "question_name",
        "answer_text",
        status.alias("status"),
    )


def get_forward_filled_answers(listings: DataFrame) -> DataFrame:
    """Return each skipped question in the latest listings with the answer a load would forward-fill."""
    fill_window = (
        Window.partitionBy("subject_id")
        .orderBy("response_pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_fill_struct(question_id: str, question_name: str) -> Column:
        texts = F.col("answers")[question_id]
        current_answer = struct_of(
            position=F.col("response_pos"),
            text=F.get(texts, 0),
            submitted_at=F.col("submitted_at"),
        )
        source = F.last(
            F.when(texts.isNotNull(), current_answer), ignorenulls=True
        ).over(fill_window)
        return struct_of(
            question_name=F.lit(question_name), skipped=texts.isNull(), source=source
        )

    return (
        read_responses(get_latest_listings(listings))
        .withColumn(
            "cells",
            F.array(
                *[
                    build_fill_struct(question_id, name)
                    for question_id, name in QUESTIONS.items()
                ]
            ),
        )
        .select("*", F.inline("cells"))
        .where("skipped")
        .select(
            "subject_id",
            "response_pos",
            "question_name",
            F.col("source.position").alias("source_pos"),
            F.col("source.text").alias("carried_text"),
            (F.col("source.submitted_at") > F.col("submitted_at")).alias(
                "source_is_later"
            ),
        )
    )


def build_response_history(listings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of responses across all listings, counting changed answers per version."""
    snapshot = F.struct("exported_at", "response_pos", *ANSWER_COLUMNS)
    versions = (
        decode_answers(read_responses(listings).dropna(subset="response_id"))
        .groupBy("subject_id", "response_id", F.col("submitted_at").alias("valid_from"))
        .agg(F.min(snapshot).alias("seen"))
    )
    version_window = Window.partitionBy("subject_id", "response_id").orderBy(
        "valid_from"
    )
    current, previous = F.col("seen"), F.col("before")
    change_count = reduce(
        add,
        (
            (~current[name].eqNullSafe(previous[name])).cast("int")
            for name in ANSWER_COLUMNS
        ),
    )
    return versions.withColumn("before", F.lag(current).over(version_window)).select(
        "subject_id",
        "response_id",
        F.row_number().over(version_window).alias("version"),
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
        current.exported_at.alias("first_seen_at"),
        current.happiness_level.alias("happiness_level"),
        F.when(previous.isNotNull(), change_count).alias("changed_answers"),
    )


def aggregate_weekly_habits(listings: DataFrame) -> DataFrame:
    """Aggregate meals, work and exercise per subject and week, attributing answers to the prior day they describe."""

    def sum_valid_minutes(habit: str) -> Column:
        minutes = F.col(f"{habit}_yday")
        return F.sum(F.when(minutes.between(0, DAY // MINUTE), minutes)).alias(habit)

    week = week_start(F.date_sub("recorded_date", 1))
    return (
        daily_responses(listings)
        .groupBy("subject_id", week.alias("week_start"))
        .agg(
            F.count("*").alias("reported_days"),
            F.count_if("breakfast_yday").alias("breakfast_days"),
            F.count_if("lunch_yday").alias("lunch_days"),
            F.avg("snack_amount_yday").alias("mean_snacks"),
            *map(sum_valid_minutes, _HABIT_DURATION_COLUMNS),
        )
    )
