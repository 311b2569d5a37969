"""Tests for the suffix tree against a pure-Python reference implementation and on held-out documents."""

import math
from collections import Counter, defaultdict

import pytest

from pulsehouse.llm import suffix_tree
from pulsehouse.llm.queries import language_model_scores
from pulsehouse.llm.suffix_tree import (
    TreeSettings,
    _with_backoff,
    score_texts,
    train_suffix_tree,
)
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    split_words,
)

END_TOKEN = " "
SETTINGS = TreeSettings()


def get_token_contexts(text: str | None) -> list[tuple[list[tuple], str]]:
    """Return a (contexts, token) pair for each token, with its preceding contexts ordered shortest first."""
    tokens = [END_TOKEN, *split_words(text), END_TOKEN]
    depths = range(SETTINGS.max_depth + 1)
    return [
        ([tuple(tokens[i - depth : i]) for depth in depths if depth <= i], tokens[i])
        for i in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    def __init__(self, docs: list[Doc]) -> None:
        self.counts = defaultdict(Counter)
        for contexts, token in (
            event for doc in docs for event in get_token_contexts(doc.text)
        ):
            for context in contexts:
                self.counts[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.counts.items()
        }
        self.mass = self.totals[()] + 0.5 * (len(self.counts[()]) + 1)
        self.strengths, self.retained = {}, set()
        for context in sorted(
            (
                c
                for c, total in self.totals.items()
                if c and total >= SETTINGS.min_count
            ),
            key=len,
        ):
            divergence, self.strengths[context] = max(
                (self.divergence(context, 4.0**n), 4.0**n) for n in range(-1, 10)
            )
            if divergence >= SETTINGS.min_divergence:
                self.retained.update(context[start:] for start in range(len(context)))

    def left_out(
        self, context: tuple, token: str, strength: float | None = None
    ) -> float:
        if not context:
            return (self.counts[()][token] - 0.5) / (self.mass - 1)
        strength = strength or self.strengths[context]
        smoothed_count = (
            self.counts[context][token]
            - 1
            + strength * self.left_out(context[1:], token)
        )
        return smoothed_count / (self.totals[context] - 1 + strength)

    def divergence(self, context: tuple, strength: float) -> float:
        counts = self.counts[context]
        ratios = {
            token: self.left_out(context, token, strength)
            / self.left_out(context[1:], token)
            for token in counts
        }
        return round(
            sum(counts[token] * math.log(ratio) for token, ratio in ratios.items())
            / counts.total(),
            6,
        )

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        n_known = base_score = score = 0
        for contexts, token in get_token_contexts(text):
            probability = (self.counts[()][token] + 0.5) / self.mass
            n_known = n_known + (token in self.counts[()])
            base_score = base_score + math.log10(probability)
            for context in filter(self.retained.__contains__, contexts):
                strength = self.strengths[context]
                probability = (self.counts[context][token] + strength * probability) / (
                    self.totals[context] + strength
                )
            score += math.log10(probability)
        return len(get_token_contexts(text)), n_known, base_score, score


def test_states_and_scores_match_reference(spark):
    """Predicting the word after "of the" requires a three-word context."""
    phrases = ["Top of the morning", "end of the line"]
    train_docs = [
        Doc(
            i,
            f"{make_random_text(i, 12, 'ab')} {phrases[i % 2]} {make_random_text(-i, 3, 'ab')}",
        )
        for i in range(80)
    ] + make_edge_case_docs()
    eval_docs = train_docs + [
        Doc(500, "top of the morning"),
        Doc(501, "top of the line"),
        Doc(502, "never seen"),
    ]
    reference = ReferenceSuffixTree(train_docs)
    tree = train_suffix_tree(make_docs_df(spark, train_docs), SETTINGS)
    assert ("top", "of", "the") in reference.retained
    assert len(reference.retained) < len(reference.strengths)
    assert {
        depth: level.count() for depth, level in enumerate(tree.levels, 1)
    } == Counter(map(len, reference.retained))

    rows = score_texts(make_docs_df(spark, eval_docs), tree).collect()
    assert len(rows) == len(eval_docs)
    actual = {(row.doc_id, row.n_tokens): tuple(row)[1:5] for row in rows}
    for doc in eval_docs:
        expected = reference.scores(doc.text)
        assert actual[doc.doc_id, expected[0]] == pytest.approx(expected, rel=1e-9)
    assert actual[500, 5][3] > actual[501, 5][3] + 1


def test_held_out_likelihood_exceeds_unigram_baseline(spark, study):
    scores_pdf = language_model_scores(spark, study).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.8
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()


def test_handles_empty_input(spark):
    tree = train_suffix_tree(make_docs_df(spark, []))
    assert score_texts(make_docs_df(spark, []), tree).count() == 0
    assert tuple(score_texts(make_docs_df(spark, [Doc(1, "a b")]), tree).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_rare_contexts_in_large_corpus_match_reference(spark):
    """A passage that occurs `min_count` times is learned even among 600,000 other tokens, and a rarer one is not."""
    passage = "quick brown foxes jump over lazy dogs"
    rarer_passage = "pack my box with five dozen jugs"
    texts = [make_random_text(i % 50, 1000, "ab") for i in range(600)]
    texts += [passage] * SETTINGS.min_count + [rarer_passage] * (SETTINGS.min_count - 1)
    train_docs = [Doc(i, text) for i, text in enumerate(texts)]
    reference = ReferenceSuffixTree(train_docs)
    tree = train_suffix_tree(make_docs_df(spark, train_docs), SETTINGS)
    assert tree.train_tokens > 600_000
    assert ("quick",) in reference.retained and ("pack",) not in reference.retained

    eval_docs = [
        Doc(i, text)
        for i, text in enumerate(
            [passage, rarer_passage, texts[0], make_random_text("held out", 200, "ab")]
        )
    ]
    actual = {
        row.doc_id: tuple(row)[1:5]
        for row in score_texts(make_docs_df(spark, eval_docs), tree).collect()
    }
    for doc in eval_docs:
        assert actual[doc.doc_id] == pytest.approx(reference.scores(doc.text), rel=1e-9)
    assert {
        depth: level.count() for depth, level in enumerate(tree.levels, 1)
    } == Counter(map(len, reference.retained))


def test_deep_count_aggregation_and_backoff_join_share_one_shuffle(spark):
    partial_counts_df = spark.range(8).selectExpr(
        "id % 4 AS state", "id % 2 AS parent", "id % 2 + 7 AS token", "id AS count"
    )
    parents_df = spark.range(2).selectExpr(
        "id AS state", "id + 7 AS token", "id / 2 AS left_out"
    )
    joined_df = _with_backoff(partial_counts_df, parents_df.hint("merge"), depth=2)
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )
    actual = sorted(joined_df.select("state", "count", "backoff").collect())
    assert actual == [(0, 4, 0), (1, 6, 0.5), (2, 8, 0), (3, 10, 0.5)]


def test_rare_states_skip_backoff_joins_and_scores_match_reference(spark, monkeypatch):
    """This corpus has subtrees rooted at every depth, which are built and looked up in two passes."""
    docs = [
        Doc(
            i,
            f"{make_random_text(i % 9, 6)} one of the {make_random_text(i % 7, 3)} the {make_random_text(i, 4, 'ab')}",
        )
        for i in range(90)
    ]
    joined_states = []

    def spy_with_backoff(partial, parents, depth):
        joined_states.extend(row.state for row in partial.select("state").collect())
        return _with_backoff(partial, parents, depth)

    monkeypatch.setattr(suffix_tree, "_with_backoff", spy_with_backoff)
    monkeypatch.setattr(suffix_tree, "_COMMON_SHARE", 0.04, raising=False)
    monkeypatch.setattr(
        suffix_tree, "_MIN_PASS_BYTES", 0.6 * sum(len(doc.text) for doc in docs)
    )
    reference = ReferenceSuffixTree(docs)
    tree = train_suffix_tree(make_docs_df(spark, docs))
    common_contexts = [
        context
        for context, total in reference.totals.items()
        if context and total >= 0.04 * tree.train_tokens
    ]
    assert len(set(joined_states)) == len(common_contexts) < len(reference.retained) / 4
    assert tree.counts.count() == sum(
        len(reference.counts[context]) for context in {(), *reference.retained}
    )
    actual = sorted(
        row[:5] for row in score_texts(make_docs_df(spark, docs), tree).collect()
    )
    assert actual == [
        pytest.approx((doc.doc_id, *reference.scores(doc.text)), rel=1e-9)
        for doc in docs
    ]
