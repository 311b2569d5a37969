"""Tests that LSH blocking pairs lines whose n-gram positions are within the edit tolerance."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pulsehouse.llm import line_dedup
from pulsehouse.llm.line_bands import (
    POSITION_MASK,
    bands,
    build_dense_blocks,
    build_pair_blocks,
    filter_candidate_bands,
)
from tests.llm.corpora import make_random_text
from tests.llm.test_line_dedup import edit_distance

pytestmark = pytest.mark.usefixtures("spark")


def find_blocked_pairs(lines: list[tuple[int, list[int]]]) -> set[tuple[int, int]]:
    """Return the line pairs that share a block. Each line is a length and the positions of the same three n-grams."""
    signatures = [
        [ngram << 16 | position for ngram, position in enumerate(positions)]
        for _, positions in lines
    ]
    rows = [
        (line_id, length, signature, "a" * length)
        for line_id, ((length, _), signature) in enumerate(zip(lines, signatures))
    ]
    rows = SparkSession.active().createDataFrame(
        rows, "line long, length int, ring array<long>, normalised string"
    )
    members_df = filter_candidate_bands(bands(rows, 128), 0.85)
    blocks = defaultdict(list)
    for row in (
        build_dense_blocks(members_df)
        .union(build_pair_blocks(members_df, rows, 0.85))
        .collect()
    ):
        blocks[row["block"]].append(row["line"])
    return {
        pair
        for block in blocks.values()
        for pair in itertools.combinations(sorted(block), 2)
    }


def find_pairs_within_tolerance(
    lines: list[tuple[int, list[int]]],
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for (a, (len_a, positions_a)), (
            b,
            (len_b, positions_b),
        ) in itertools.combinations(enumerate(lines), 2)
        if all(
            100 * (abs(p - q) + abs(len_a - p - len_b + q)) <= 15 * max(len_a, len_b)
            for p, q in zip(positions_a, positions_b)
        )
    }


def make_random_lines(min_length: int, count: int) -> list[tuple[int, list[int]]]:
    rng = random.Random(0)
    return [
        (length, rng.sample(range(length), 3))
        for length in rng.choices(range(min_length, 2 * min_length), k=count)
    ]


def test_lines_with_same_ngrams_at_distant_positions_are_not_paired():
    lines = make_random_lines(60, 500)
    assert find_blocked_pairs(lines) == find_pairs_within_tolerance(lines) != set()


def test_no_false_negatives_for_long_lines_or_near_dense_blocks():
    lines = make_random_lines(600, 500) + [
        (800 + i, [100 + i, 300, 500]) for i in range(200)
    ]
    assert find_blocked_pairs(lines) >= find_pairs_within_tolerance(lines)


def test_unknown_ngram_position_matches_any_position():
    assert find_blocked_pairs(
        [(100, [1, 2, POSITION_MASK]), (100, [1, 2, 90]), (100, [1, 2, 3])]
    ) == {(0, 1), (0, 2)}


def evaluate_distance_filter(*cases: tuple[str, str, int]) -> list[bool]:
    cases_df = SparkSession.active().createDataFrame(
        list(cases), "a string, b string, edits int"
    )
    return [
        exceeds_bound
        for (exceeds_bound,) in cases_df.select(
            line_dedup._exceeds_ngram_bound(*map(F.col, cases_df.columns))
        ).collect()
    ]


def test_ngram_count_filter_rejects_only_pairs_over_edit_limit():
    pairs = list(
        itertools.combinations(
            [make_random_text(i, 3 + i % 4, "abé😀") for i in range(20)], 2
        )
    )
    assert evaluate_distance_filter(
        *[(a, b, int(edit_distance(a, b))) for a, b in pairs]
    ) == [False] * len(pairs)
    assert evaluate_distance_filter(
        ("the " * 500, "the " * 250 + "and " * 250, 300)
    ) == [True]
