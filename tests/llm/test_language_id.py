"""Test language identification on held-out documents and edge cases."""

from collections import Counter

import numpy as np
import pytest

from pulsehouse.llm.language_id import (
    CharacterNgrams,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from pulsehouse.llm.queries import predicted_languages
from tests.llm.corpora import (
    Doc,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    load_sample_docs,
)

ALPHABETS = {"en": "etaoinshrdlu", "el": "αβγδεζηθ", "ja": "あいうえおかき"}


def has_letter(doc: Doc) -> bool:
    return any(map(str.isalpha, doc.text or ""))


def test_held_out_accuracy(spark, study):
    labels = {doc.doc_id: doc.lang for doc in load_sample_docs(study)}
    rows = predicted_languages(spark, study).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_predictions_use_full_text_and_ignore_adjacent_rows(spark):
    training_docs = [
        Doc(n, make_random_text(n, 50, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(10)
    ]
    model = train_language_model(
        make_docs_df(spark, [*training_docs, Doc(1, None), Doc(2, "unlabelled", None)])
    )
    mostly_greek = Doc(
        1,
        f"{make_random_text(1, 3000)} {make_random_text(2, 9000, ALPHABETS['el']).upper()}",
    )
    docs = [mostly_greek, Doc(2, "あいう!"), Doc(3, "te αβ"), *make_edge_case_docs()]
    input_df = make_docs_df(spark, docs, partitions=1)
    result_df = identify_languages(input_df, model)
    assert result_df.columns == [*input_df.columns, "lang_pred"]
    predictions = to_multiset(result_df, "doc_id", "lang_pred", "score")
    assert {(1, "el"), (2, "ja"), (9004, "en")} <= {row[:2] for row in predictions}
    assert {row for row in predictions if row[1] == "und"} == {
        (doc.doc_id, "und", 0) for doc in docs if not has_letter(doc)
    }
    assert (
        to_multiset(
            identify_languages(make_docs_df(spark, docs[::-1], 5), model),
            "doc_id",
            "lang_pred",
            "score",
        )
        == predictions
    )
    assert to_multiset(
        drop_unidentified(input_df, model, min_score=0), *Doc._fields
    ) == Counter(filter(has_letter, docs))


def test_model_without_training_data_predicts_undetermined(spark):
    model = train_language_model(make_docs_df(spark, []))
    docs_df = make_docs_df(spark, [Doc(1, "words"), Doc(2, "123")])
    assert identify_languages(make_docs_df(spark, []), model).count() == 0
    assert set(
        to_multiset(identify_languages(docs_df, model), "lang_pred", "score")
    ) == {("und", 0)}
    assert set(to_multiset(drop_unidentified(docs_df, model), "doc_id")) == {(1,)}


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            make_docs_df(spark, [Doc(n, "a", str(n)) for n in range(5)]),
            CharacterNgrams(bucket_bits=24),
        )
