"""Test the Jaccard join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import pytest

from pulsehouse.llm.jaccard_join import JaccardRule, drop_near_duplicates, jaccard_join
from pulsehouse.llm.queries import near_duplicate_components
from tests.llm.corpora import (
    Doc,
    to_multiset,
    find_connected_components,
    replace_random_words,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    load_sample_docs,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(
    docs: list[Doc], rule: JaccardRule = JaccardRule()
) -> Counter:
    size, shingles = rule.shingle_words, []
    for words in (split_words(doc.text) for doc in docs):
        shingles.append(
            {
                " ".join(words[i : i + size])
                for i in range(max(len(words) - size, 0) + 1)
                if words
            }
        )

    def is_similar(a: set, b: set) -> bool:
        return bool(overlap := len(a & b)) and 100 * overlap >= rule.min_percent * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(docs)), 2)
        if is_similar(shingles[a], shingles[b])
    ]
    components = find_connected_components(range(len(docs)), edges)
    degrees = Counter(itertools.chain(*edges))
    min_ids = {
        component: min({docs[i].doc_id for i in component} - {None}, default=None)
        for component in set(components.values())
    }
    return Counter(
        (doc.doc_id, len(shingles[i]), min_ids[components[i]], degrees[i])
        for i, doc in enumerate(docs)
    )


def make_near_duplicate_docs() -> list[Doc]:
    """Build a chain, a large cluster, exact duplicates, boilerplate, and pairs at and just below the threshold."""
    chain = itertools.accumulate(
        range(12),
        lambda text, step: replace_random_words(text, step, 2),
        initial=make_random_text("chain", 100),
    )
    texts = [
        *chain,
        *(
            replace_random_words(make_random_text("group", 90), n, n % 4)
            for n in range(70)
        ),
    ]
    texts += [
        f"{make_random_text('boilerplate', 40)} {make_random_text(n, n % 12)}"
        for n in range(30)
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u v",
        "p q r s t u v w x",
        "Hi there",
        "hi\tTHERE",
        "hi",
        "",
    ]
    random.Random(0).shuffle(texts)
    return [
        *itertools.starmap(Doc, enumerate(texts)),
        Doc(None, texts[0]),
        *make_edge_case_docs(),
    ]


@pytest.mark.parametrize(
    "rule",
    [JaccardRule(), JaccardRule(shingle_words=2, min_percent=50, group_members=4)],
)
def test_edges_and_components_match_brute_force(spark, rule):
    assert to_multiset(
        jaccard_join(make_docs_df(spark, make_near_duplicate_docs()), rule), *COLUMNS
    ) == brute_force_jaccard_join(make_near_duplicate_docs(), rule)


def test_sample_corpus_matches_brute_force(spark, study):
    assert to_multiset(
        near_duplicate_components(spark, study), *COLUMNS
    ) == brute_force_jaccard_join(load_sample_docs(study))


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = make_random_text(0, 80)
    expected = [
        Doc(2, text, source="a"),
        Doc(3, ""),
        Doc(4, None),
        Doc(5, make_random_text(1, 80)),
    ]
    input_df = make_docs_df(
        spark,
        [
            Doc(None, text),
            Doc(7, replace_random_words(text, 0, 1)),
            Doc(2, text, source="b"),
            *expected,
            expected[3],
        ],
    )
    result_df = drop_near_duplicates(input_df)
    assert result_df.columns == input_df.columns
    assert to_multiset(result_df, *Doc._fields) == Counter(expected)


def test_empty_input_has_no_components(spark):
    assert jaccard_join(make_docs_df(spark, [])).count() == 0
