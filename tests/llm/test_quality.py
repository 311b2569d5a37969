"""Tests for the adaptive quality rules and the nearest-neighbour classifier."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulsehouse.llm.corpus import LABELS, WORD_PATTERN
from pulsehouse.llm.quality_neighbours import (
    embed,
    score_quality,
    train_neighbour_model,
)
from pulsehouse.llm.quality_rules import drop_low_quality, evaluate_quality
from pulsehouse.llm.queries import quality_scores, quality_verdicts
from tests.llm.corpora import (
    Doc,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    load_sample_docs,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(doc: Doc) -> tuple:
    text = doc.text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc.doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def join_labels(result_df, study):
    return result_df.toPandas().merge(pq.read_table(LABELS.path_in(study)).to_pandas())


def test_metrics_match_reference_on_edge_cases(spark):
    eight_words = make_random_text(0, 8)
    texts = [
        "a " * 9,
        f"{eight_words} x {eight_words}",
        f"{eight_words} {eight_words.upper()}",
        "a\na \n\n\n \n \na\n#<é>\r\n#<é>",
        eight_words,
        eight_words,
    ]
    docs = [*(Doc(i, text) for i, text in enumerate(texts)), *make_edge_case_docs()]
    assert to_multiset(
        evaluate_quality(make_docs_df(spark, docs)), *METRIC_COLUMNS
    ) == Counter(map(measures, docs))


def test_sample_corpus_metrics_match_reference_and_low_quality_docs_are_dropped(
    spark, study
):
    verdicts_df = quality_verdicts(spark, study)
    assert to_multiset(verdicts_df, *METRIC_COLUMNS) == Counter(
        map(measures, load_sample_docs(study))
    )
    labelled_pdf = join_labels(verdicts_df, study)
    assert not labelled_pdf.kept[labelled_pdf.base_failed].any()
    assert (
        labelled_pdf.kept[
            (labelled_pdf.quality == 1) & ~labelled_pdf.base_failed
        ].mean()
        > 0.98
    )
    assert labelled_pdf.kept[labelled_pdf.quality == 0].mean() < 0.05


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def make_tabular_doc(doc_id: int, source: str | None) -> Doc:
        return Doc(
            doc_id, make_random_text(doc_id, 40).replace(" ", "| "), None, source
        )

    typical_docs = [Doc(i, make_random_text(i, 40), None, None) for i in range(300)] + [
        make_tabular_doc(i, "tables") for i in range(300, 360)
    ]
    input_df = make_docs_df(
        spark,
        [*typical_docs, make_tabular_doc(400, None), make_tabular_doc(401, "tiny")],
    )
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert to_multiset(filtered_df, *Doc._fields) == Counter(typical_docs)


def test_repetition_passing_base_rules_fails_only_when_outlier_for_source(spark):
    def make_repetitive_docs(doc_id: int, source: str) -> list[Doc]:
        lines = [make_random_text((doc_id, i), 15) for i in range(5)] + ["more"] * 5
        repeated_phrase = make_random_text(doc_id, 10)
        texts = [
            "\n".join(lines),
            f"{repeated_phrase} {make_random_text(-doc_id, 80)} {repeated_phrase}",
        ]
        return [Doc(doc_id + i, text, source=source) for i, text in enumerate(texts)]

    song_docs = [
        doc for i in range(200, 260, 2) for doc in make_repetitive_docs(i, "songs")
    ]
    docs = [
        *(Doc(i, make_random_text(i, 60)) for i in range(100)),
        *make_repetitive_docs(100, "web"),
        *song_docs,
    ]
    rows = evaluate_quality(make_docs_df(spark, docs)).collect()
    assert not any(row.base_failed for row in rows)
    failed_rules_by_doc = {row.doc_id: row.failed_rules for row in rows if not row.kept}
    assert failed_rules_by_doc == {100: ["repeated_lines"], 101: ["repeated_words"]}


def test_classifier_held_out_accuracy(spark, study):
    held_out_pdf = join_labels(quality_scores(spark, study), study).query("held_out")
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9


def test_scores_match_brute_force_knn(spark):
    docs = [
        Doc(i, make_random_text(i, 30).replace(" ", "$$ ", i % 30)) for i in range(120)
    ] + make_edge_case_docs()
    label_rows = [(i, int(i % 30 < 15)) for i in range(90)] + [
        (0, 1),
        (91, None),
        (9000, 0),
        (9007, 1),
        (None, 1),
        (777, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    model = train_neighbour_model(make_docs_df(spark, docs), labels_df, max_examples=80)
    assert len(model.labels) == 80
    assert np.allclose(
        train_neighbour_model(
            make_docs_df(spark, docs[::-1], 5), labels_df, max_examples=80
        ).vectors,
        model.vectors,
    )

    expected = []
    for doc in docs:
        similarities = (
            model.vectors @ embed(pa.array([doc.text], pa.string()), model)[0]
        )
        weights = np.where(
            similarities >= max(np.sort(similarities)[-9] - 1e-9, 1e-9),
            similarities**8,
            0,
        )
        expected.append(
            (
                str(doc.doc_id),
                (
                    weights @ model.labels / weights.sum()
                    if weights.any()
                    else model.prior
                ),
            )
        )
    actual = sorted(
        (str(row.doc_id), row.score)
        for row in score_quality(make_docs_df(spark, docs), model).collect()
    )
    assert actual == [
        (doc_id, pytest.approx(score, abs=1e-8)) for doc_id, score in sorted(expected)
    ]


def test_handles_empty_input(spark):
    empty_df = make_docs_df(spark, [])
    model = train_neighbour_model(
        empty_df, spark.createDataFrame([], "doc_id long, label int")
    )
    assert (
        evaluate_quality(empty_df).count()
        == score_quality(empty_df, model).count()
        == 0
    )
    assert (
        score_quality(make_docs_df(spark, [Doc(1, "some words")]), model).first().score
        == 0.5
    )
