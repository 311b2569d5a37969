"""Tests that operators delete each large intermediate table as soon as the next one is written."""

from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest

from pulsehouse.llm import line_dedup, scratch, suffix_tree
from pulsehouse.llm.suffix_tree import TreeSettings, score_texts, train_suffix_tree
from tests.llm.corpora import Doc, make_docs_df, make_random_text
from tests.llm.test_suffix_tree import ReferenceSuffixTree


@pytest.fixture
def on_disk(monkeypatch) -> list[list[list[str]]]:
    """Record the columns of every scratch table on disk after each write."""
    original_write_table = scratch.write_table
    columns_by_path = {}
    snapshots = []

    def spy_write_table(df, path):
        table = original_write_table(df, path)
        columns_by_path[Path(urlparse(path).path)] = df.columns
        snapshots.append(
            [
                columns
                for table_path, columns in columns_by_path.items()
                if table_path.exists()
            ]
        )
        return table

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    return snapshots


def test_block_tables_are_deleted_before_lines_are_compared(spark, on_disk):
    docs = [Doc(i, f"{make_random_text(0, 30)} {i}") for i in range(3)]
    assert [
        row.doc_id
        for row in line_dedup.drop_repeated_lines(make_docs_df(spark, docs)).collect()
    ] == [0]
    snapshots_with_blocks = [
        tables for tables in on_disk if ["line", "block"] in tables
    ]
    assert snapshots_with_blocks and all(
        ["a", "b"] not in tables for tables in snapshots_with_blocks
    )


def test_count_tables_are_deleted_after_backoff_join(spark, on_disk):
    train_suffix_tree(
        make_docs_df(spark, [Doc(i, make_random_text(0, 30)) for i in range(6)]),
        TreeSettings(max_depth=2),
    )
    assert (
        max(tables.count(["state", "parent", "token", "count"]) for tables in on_disk)
        == 1
    )


def test_multi_pass_tree_scores_match_reference(spark, on_disk, monkeypatch):
    docs = [
        Doc(
            i,
            f"{make_random_text(i, 9, 'ab')} {make_random_text(i % 3, 5)} {make_random_text(-i, 2, 'ab')}",
        )
        for i in range(60)
    ]
    monkeypatch.setattr(
        suffix_tree, "_MIN_PASS_BYTES", 0.6 * sum(len(doc.text) for doc in docs)
    )
    tree = train_suffix_tree(make_docs_df(spark, docs))
    reference = ReferenceSuffixTree(docs)
    assert (
        sum("backoff" in columns for columns in on_disk[-1])
        == 2 * TreeSettings().max_depth
    )
    actual = sorted(
        row[:5] for row in score_texts(make_docs_df(spark, docs), tree).collect()
    )
    assert actual == [
        pytest.approx((doc.doc_id, *reference.scores(doc.text)), rel=1e-9)
        for doc in docs
    ]


def test_multi_pass_line_dedup_finds_matches_across_passes(spark, on_disk, monkeypatch):
    """Each line matches only the next shorter and longer line with the same seed, so each group spans the passes."""
    monkeypatch.setattr(line_dedup, "_MIN_PASS_BYTES", 20_000)
    lengths = [int(230 * 1.11**step) for step in range(7)]
    docs = [
        Doc(1000 * seed + length, make_random_text(seed, 99)[:length])
        for seed in (1, 2)
        for length in lengths
    ]
    assert sorted(
        row.doc_id
        for row in line_dedup.drop_repeated_lines(make_docs_df(spark, docs)).collect()
    ) == [1230, 2230]
    candidate_table_counts = [
        sum("symbols" in columns for columns in tables) for tables in on_disk
    ]
    assert (
        max(candidate_table_counts) == 1
        and list(pairwise(candidate_table_counts)).count((0, 1)) == 2
    )


def test_pairs_exceeding_pass_size_are_all_compared_in_batches(spark, on_disk):
    lines_df = spark.range(20).selectExpr(
        "id AS line", "20 AS length", "repeat(string(id % 2), 20) AS normalised"
    )
    side_dfs = [lines_df.selectExpr(f"struct(line) AS {side}") for side in "ab"]
    pairs_df = side_dfs[0].crossJoin(side_dfs[1]).where("a < b")
    candidates_df = lines_df.selectExpr("*", "normalised AS symbols")
    with scratch.ScratchDirectory(spark) as scratch_dir:
        actual = line_dedup._confirmed(
            pairs_df, candidates_df, line_dedup.LineMatchSettings(), 2000, scratch_dir
        ).collect()
    assert sorted(map(tuple, actual)) == [
        (a, b) for a in range(20) for b in range(a + 2, 20, 2)
    ]
    assert len(on_disk) == 1 + 3
