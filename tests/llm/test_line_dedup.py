"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import regex

from pulsehouse.llm import line_dedup
from pulsehouse.llm import scratch as scratch_tables
from pulsehouse.llm.line_dedup import (
    LineMatchSettings,
    deduplicate_lines,
    drop_repeated_lines,
)
from pulsehouse.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    Doc,
    to_multiset,
    find_connected_components,
    replace_random_words,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    load_sample_docs,
)


def normalised(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_distance(a: str, b: str) -> int:
    b_code_points = np.array(list(map(ord, b)))
    offsets = np.arange(len(b) + 1)
    row = offsets
    for i, character in enumerate(a, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (b_code_points != ord(character)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def find_similar_pairs(lines: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Yield all pairs at least 85% similar. An edit changes at most n n-grams, so the n-gram prefilter is lossless."""

    @cache
    def get_ngrams(line: str, n: int) -> set[str]:
        counts = Counter(line[i : i + n] for i in range(len(line) - n + 1))
        return {
            f"{ngram}{occurrence}"
            for ngram, count in counts.items()
            for occurrence in range(count)
        }

    lines, bit_indexes = sorted(lines, key=len), {}
    masks = [
        sum(
            1 << bit_indexes.setdefault(ngram, len(bit_indexes))
            for ngram in get_ngrams(line, 3)
        )
        for line in lines
    ]
    lengths = np.array(list(map(len, lines)))
    for i, (a, mask_a) in enumerate(zip(lines, masks)):
        max_edits = 15 * len(a) // 100
        candidate_slice = slice(np.searchsorted(lengths, len(a) - max_edits), i)
        for b, mask_b in zip(lines[candidate_slice], masks[candidate_slice]):
            if (
                (mask_a & mask_b).bit_count() >= len(a) - 2 - 3 * max_edits
                and len(get_ngrams(a, 5) & get_ngrams(b, 5))
                >= len(a) - 4 - 5 * max_edits
                and edit_distance(a, b) <= max_edits
            ):
                yield a, b


def add_typos(line: str, n_typos: int) -> str:
    positions = set(random.Random(line).sample(range(len(line)), n_typos))
    return "".join(
        "z" if i in positions else character for i, character in enumerate(line)
    )


def test_duplicate_groups_match_brute_force(spark):
    """Cumulative edits create transitive matches; shuffled words create dissimilar lines that share n-grams."""
    rng = random.Random(0)
    settings = LineMatchSettings()
    lines = []
    for seed in range(4):
        words = make_random_text(seed, 40).split()
        for line in (" ".join(words), " ".join(rng.sample(words, len(words)))):
            for step in range(14):
                lines.append(line)
                line = replace_random_words(
                    line if seed % 2 else lines[-1 - step], (seed, line), 1
                )
    rng.shuffle(lines)
    distinct_lines = sorted(set(lines))

    def is_similar(a: str, b: str) -> bool:
        return 100 * edit_distance(a, b) <= 15 * max(len(a), len(b))

    groups = find_connected_components(
        distinct_lines,
        (
            pair
            for pair in itertools.combinations(distinct_lines, 2)
            if is_similar(*pair)
        ),
    )
    assert 8 <= len(set(groups.values())) < 0.7 * len(distinct_lines)
    first_index_by_group = {
        groups[line]: i for i, line in reversed(list(enumerate(lines)))
    }
    docs = [
        Doc(start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    expected = [
        (
            start,
            "\n".join(
                lines[i]
                for i in range(start, start + 4)
                if i in first_index_by_group.values()
            ),
        )
        for start, *_ in docs
    ]
    assert to_multiset(
        deduplicate_lines(make_docs_df(spark, docs), settings), "doc_id", "text"
    ) == Counter(expected)


def test_detects_near_duplicates_across_line_lengths(spark):
    # The lines and their perturbed copies are synthetic test data.
    perturbations = {
        "one typo": lambda line: add_typos(line, 1),
        "a tenth mistyped": lambda line: add_typos(line, len(line) // 10),
        "cut to the limit": lambda line: line[: len(line) - 15 * len(line) // 100 + 1],
    }
    cases = list(itertools.product(perturbations, (4, 5, 10, 20, 40, 100), range(40)))
    lines = [make_random_text(i, n_words) for i, (_, n_words, _) in enumerate(cases)]
    docs = [
        Doc(i, f"{line}\n{perturbations[cases[i][0]](line)}")
        for i, line in enumerate(lines)
    ]
    rows = deduplicate_lines(make_docs_df(spark, docs)).collect()
    assert all(row.text.startswith(lines[row.doc_id]) for row in rows)
    recall = {
        kind: np.mean([row.n_removed for row in rows if cases[row.doc_id][0] == kind])
        for kind in perturbations
    }
    assert recall["one typo"] == recall["cut to the limit"] == 1
    assert recall["a tenth mistyped"] >= 0.9


def test_sample_corpus_is_deduplicated_with_high_recall_and_no_false_positives(
    spark, study
):
    """All exact duplicates and nearly all near-duplicates, defined by edit distance alone, are removed."""

    def get_normalised_lines(texts) -> list[str]:
        return [
            normalised_line
            for text in texts
            for line in text.split("\n")
            if (normalised_line := normalised(line))
        ]

    lines = set(get_normalised_lines(doc.text for doc in load_sample_docs(study)))
    groups = find_connected_components(lines, find_similar_pairs(lines))

    retained_lines = get_normalised_lines(
        row.text for row in deduplicated_lines(spark, study).collect()
    )
    assert len(retained_lines) == len(set(retained_lines))
    assert {groups[line] for line in retained_lines} == set(groups.values())
    recall = (len(lines) - len(retained_lines)) / (
        len(lines) - len(set(groups.values()))
    )
    assert recall >= 0.99


def test_handles_edge_cases_and_formatting_differences(spark):
    docs = [
        Doc(1, "Accept all cookies!\n\n---\nFirst story\nACCEPT  all cookies"),
        Doc(2, "accept, all... cookies\r\n\n---\nSecond story\n"),
        Doc(3, "first STORY"),
    ]
    expected = [
        (1, "Accept all cookies!\n\n---\nFirst story", 3, 1),
        (2, "\n---\nSecond story\n", 2, 1),
        (3, "", 1, 1),
    ]
    for doc in make_edge_case_docs():
        expected.append(
            (
                doc.doc_id,
                doc.text,
                sum(bool(normalised(line)) for line in (doc.text or "").split("\n")),
                0,
            )
        )
    input_df = make_docs_df(spark, docs + make_edge_case_docs())
    result_df = deduplicate_lines(input_df)
    assert result_df.columns == [*input_df.columns, "n_lines", "n_removed"]
    assert to_multiset(result_df, "doc_id", "text", "n_lines", "n_removed") == Counter(
        expected
    )
    assert set(to_multiset(result_df, "row", "kept", "line")) == {("theirs",) * 3}


def test_empty_input_returns_empty_output(spark):
    input_df = make_docs_df(spark, [])
    result_df = drop_repeated_lines(input_df)
    assert (result_df.columns, result_df.count()) == (input_df.columns, 0)


def test_hashes_are_sorted_once_with_whole_stage_codegen(spark):
    lines_df = spark.range(3).selectExpr(
        "id AS line", "repeat(string(id), 20) AS normalised"
    )
    plan = (
        line_dedup._build_lsh_blocks(
            lines_df, LineMatchSettings(), line_dedup._LENGTH_BANDS[0]
        )
        ._jdf.queryExecution()
        .executedPlan()
    )
    (sort_node,) = [
        node for node in plan.toString().splitlines() if "sort_array" in node
    ]
    assert sort_node.lstrip(" +-").startswith("*")


def test_lines_sharing_multiple_dense_blocks_are_paired_once(spark):
    rng = random.Random(0)
    blocks = [sorted(rng.sample(range(60), 20)) for _ in range(12)]
    group_ids = [0 if line < 30 else line - line % 2 for line in range(60)]
    rows = [
        (block, line, 99, group_ids[line])
        for block, lines in enumerate(blocks)
        for line in lines
    ]
    with line_dedup.ScratchDirectory(spark) as scratch:
        members_df = spark.createDataFrame(
            rows, "block long, line long, length int, group long"
        )
        pairs = line_dedup._build_cross_group_pairs(
            line_dedup._filter_multi_group_blocks(members_df, scratch), scratch
        ).collect()
    expected = {
        (a, b)
        for lines in blocks
        for a, b in itertools.combinations(lines, 2)
        if group_ids[a] != group_ids[b]
    }
    assert Counter(tuple(sorted((a.line, b.line))) for a, b in pairs) == Counter(
        expected
    )


def test_lines_with_common_prefix_are_grouped_without_python_udfs(spark, monkeypatch):
    """All lines share most of their LSH bands, but each is similar only to its own copy with typos."""
    original_write_table = scratch_tables.write_table
    plans = []

    def spy_write_table(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write_table(df, path)

    monkeypatch.setattr(scratch_tables, "write_table", spy_write_table)
    # The lines and their perturbed copies are synthetic test data.
    lines = [
        f"{make_random_text('passage', 30)[:120]} {make_random_text(i, 20)[:60]}"
        for i in range(40)
    ]
    docs = [
        Doc(i, line)
        for i, line in enumerate(lines + [add_typos(line, 2) for line in lines])
    ]
    assert sorted(
        row.doc_id for row in drop_repeated_lines(make_docs_df(spark, docs)).collect()
    ) == list(range(40))
    assert not any(regex.search("Python|Pandas|Arrow", plan) for plan in plans)
    assert any(
        regex.search("Join .*arrays_overlap.*levenshtein", plan) for plan in plans
    )


def test_dissimilar_pair_sharing_bands_is_compared_once(spark, monkeypatch):
    original_confirmed = line_dedup._confirmed
    compared_pairs = []

    def spy_confirmed(pairs_df, *args):
        compared_pairs.extend(pairs_df.collect())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_confirmed", spy_confirmed)
    docs = [
        Doc(
            i,
            f"{make_random_text('passage', 200)[:600]} {make_random_text(i, 200)[:400]}",
        )
        for i in range(2)
    ]
    assert drop_repeated_lines(make_docs_df(spark, docs)).count() == 2
    assert len(compared_pairs) == 1
