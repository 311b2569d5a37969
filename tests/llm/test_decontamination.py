"""Test phrase search and contamination detection against a brute-force scan."""

import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq

from pulsehouse.llm.corpus import BENCHMARK
from pulsehouse.llm.decontamination import drop_contaminated, find_contamination
from pulsehouse.llm.phrase_index import PhraseIndex
from pulsehouse.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    Doc,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    load_sample_docs,
    split_words,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def windows(text: str | None, size: int) -> set[tuple]:
    words = split_words(text, TERM_PATTERN)
    return {
        tuple(words[pos : pos + size])
        for pos in range(max(len(words) - size, 0) + 1)
        if words
    }


def find_match_end(words: list[str], start: int, ngram: tuple, slop: int) -> int | None:
    num_matched = 0
    for pos in range(start, min(start + len(ngram) + slop, len(words))):
        num_matched += words[pos] == ngram[num_matched]
        if num_matched in (0, len(ngram)):
            return pos + 1 if num_matched else None
    return None


def test_finds_exact_and_proximity_matches_with_small_vocabulary(spark, tmp_path):
    rng = random.Random(3)
    docs = [
        Doc(n, " ".join(rng.choices(["a", "B", "c,", "é", "7"], k=rng.randint(0, 60))))
        for n in range(60)
    ]
    items = [
        (f"q{n % 9}", " ".join(rng.choices("abcé7z", k=rng.randint(0, 8))))
        for n in range(14)
    ] + [(None, "c a b")]
    expected = set()
    for doc in docs:
        words = split_words(doc.text, TERM_PATTERN)
        for item_id, ngram, start in (
            (i, w, s)
            for i, text in items
            for w in windows(text, 4)
            for s in range(len(words))
        ):
            if end := find_match_end(words, start, ngram, slop=2):
                expected.update(
                    (doc.doc_id, item_id, end - start == len(ngram), pos)
                    for pos in range(start, end)
                )

    PhraseIndex.build(
        make_docs_df(spark, docs), str(tmp_path / "index"), segment_bytes=500
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    matches = index.search(
        spark.createDataFrame(items, "item_id string, text string"), 4, slop=2, block=10
    ).collect()
    actual = Counter(
        (m.document.doc_id, m.item_id, m.exact, pos)
        for m in matches
        for pos in range(m.start, m.end)
    )
    assert actual == Counter(expected)
    assert {is_exact for _, _, is_exact, _ in expected} == {True, False}


def test_sample_corpus_matches_brute_force(spark, study):
    item_ids_by_ngram = {}
    for item in pq.read_table(BENCHMARK.path_in(study)).to_pylist():
        for ngram in windows(item["text"], 13):
            item_ids_by_ngram.setdefault(ngram, set()).add(str(item["item_id"]))
    expected = Counter()
    for doc in load_sample_docs(study):
        words, hits, item_ids = split_words(doc.text, TERM_PATTERN), set(), set()
        for size, pos in (
            (size, pos)
            for size in set(map(len, item_ids_by_ngram))
            for pos in range(len(words) - size + 1)
        ):
            if matched_ids := item_ids_by_ngram.get(tuple(words[pos : pos + size])):
                hits.update(range(pos, pos + size))
                item_ids |= matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected[
            doc.doc_id,
            len(words),
            len(hits),
            len(item_ids),
            digest,
            bool(hits) and 20 * len(hits) >= len(words),
        ] += 1
    result_df = benchmark_contamination(spark, study)
    assert to_multiset(result_df, *result_df.columns[:6]) == expected
    assert any(row[-1] for row in expected)


def test_drop_contaminated_applies_threshold_and_handles_edge_cases(spark):
    quote = make_random_text("quote", 13)
    benchmark_df = spark.createDataFrame(
        [(1, quote), (1, quote), (2, None), (3, "?!"), (None, "Two words")],
        BENCHMARK.schema,
    )
    contaminated_docs = [
        Doc(1, f"{make_random_text(1, 247)} {quote.upper()}"),
        Doc(None, "two... words"),
        *[Doc(9007, quote)] * 2,
    ]
    clean_docs = [
        Doc(2, f"{make_random_text(2, 248)} {quote}"),
        Doc(3, quote.replace(" ", " well ", 1)),
        *make_edge_case_docs(),
    ]
    input_df = make_docs_df(spark, contaminated_docs + clean_docs)
    result_df = drop_contaminated(input_df, benchmark_df)
    assert result_df.columns == input_df.columns
    assert to_multiset(result_df, *Doc._fields) == Counter(clean_docs)


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df = spark.createDataFrame([(1, "a b")], BENCHMARK.schema)
    assert find_contamination(make_docs_df(spark, []), benchmark_df).count() == 0
    result_df = find_contamination(
        make_docs_df(spark, [Doc(1, "a b"), Doc(2, None)]), benchmark_df.limit(0)
    )
    assert set(
        to_multiset(result_df, "doc_id", "n_words", "n_hit", "contaminated")
    ) == {(1, 2, 0, False), (2, 0, 0, False)}
