"""Tests for source mixing against hand-computed targets and sequential fair queuing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsehouse.llm.mixing import assign_cyclic_weights, plan_mix
from pulsehouse.llm.queries import plan_standard_mix
from tests.llm.corpora import (
    Doc,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    split_words,
)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = [
        Doc(1, "", source=source) for source in ("b", None, "😀", "B", "￿", "a", "a")
    ]
    expected = [("B", 5), ("a", 2), ("b", 1), ("￿", 5), ("😀", 2), (None, 1)]
    assert to_multiset(
        assign_cyclic_weights(make_docs_df(spark, docs), (5, 2, 1)), "source", "weight"
    ) == Counter(expected)


def test_excess_budget_is_redistributed_and_schedule_stays_proportional(spark):
    """Of 9,000 words, a's 5,625 are capped at 1,000, then b's 5,333 at 4,000, leaving 4,000 for the null source."""
    sources = ["a"] * 50 + ["b"] * 200 + [None] * 350
    docs = [
        Doc(i, make_random_text(i, 8 + i % 5), source=source)
        for i, source in enumerate(sources)
    ]
    targets = {"a": 1000, "b": 4000, None: 4000}
    mix = plan_standard_mix(make_docs_df(spark, docs))
    report = mix.report().collect()
    assert {(row.source, row.source_size, row.target) for row in report} == {
        ("a", 500, 1000),
        ("b", 2000, 4000),
        (None, 3500, 4000),
    }
    assert all(row.taken in (row.size, 2 * row.size) for row in report)

    words_by_source, position = Counter(), 0
    for entry in mix.schedule.orderBy("position").collect():
        assert entry.position == position
        position += entry.size
        words_by_source[entry.document.source] += entry.size
        assert entry.finish_time == pytest.approx(
            words_by_source[entry.document.source] / targets[entry.document.source]
        )
        assert all(
            abs(words_by_source[source] - position * target / 9000) <= 24
            for source, target in targets.items()
        )
    assert abs(position - 9000) <= 6
    assert words_by_source == {
        source: sum(row.taken for row in report if row.source == source)
        for source in targets
    }

    repartitioned_df = make_docs_df(spark, reversed(docs), partitions=7)
    assert to_multiset(
        plan_standard_mix(repartitioned_df).apply(repartitioned_df),
        "doc_id",
        "position",
    ) == to_multiset(mix.schedule, "document.doc_id", "position")


def test_handles_edge_cases_and_missing_or_zero_weights(spark):
    docs = [
        *make_edge_case_docs(),
        Doc(1, "not listed", source="other"),
        Doc(2, "switched off", source="off"),
    ]
    weights_df = spark.createDataFrame(
        [("web", 1.0), ("web", 2.0), (None, 1.0), ("off", 0.0)],
        "source string, weight double",
    )
    input_df = make_docs_df(spark, docs)
    mix = plan_mix(input_df, weights_df, budget_share=5, max_epochs=2)
    sizes = {doc: len(split_words(doc.text)) for doc in docs}
    epochs = {
        doc: 2 * (size > 0 and doc.source in ("web", None))
        for doc, size in sizes.items()
    }
    expected = Counter(
        (doc.doc_id, sizes[doc], sizes[doc] * epochs[doc]) for doc in docs
    )
    assert to_multiset(mix.report(), "doc_id", "size", "taken") == expected
    mixed_df = mix.apply(input_df).where(F.col("size") == "theirs")
    assert to_multiset(mixed_df, *Doc._fields) == +Counter(epochs)


def test_empty_input_returns_empty_mix(spark):
    assert plan_standard_mix(make_docs_df(spark, [])).report().count() == 0
