"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate identical texts into a single node.
2. Apply prefix filtering: order shingles by the number of nodes that contain them. Two linked nodes must share one
   of their rarest shingles (their *probes*), so a node with no shared probe is pruned. This removes most nodes.
3. Partition the remaining nodes so that similar ones land in the same size-bounded group. A group's column in the
   matrix is the union of its members' shingles.
4. Pair up groups that share a probe. Each member of one group is a query against the other, and its overlap with
   that group's union is an upper bound on its overlap with any member. Exact overlaps are computed only for queries
   whose bound meets the threshold.
5. Emit link counts and a spanning forest for each group pair instead of node pairs, then merge the forests.

Shingles are compared as 64-bit hashes. Counting the links among n distinct but mutually similar texts takes O(n^2)
matrix arithmetic, which is distributed across tasks by group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsehouse.llm.components import connected_components, relabel
from pulsehouse.llm.corpus import (
    join_document_results,
    document_key,
    deduplicate_documents,
    unpack_rows,
)
from pulsehouse.llm.key_counts import SHARD_BYTES, Shards
from pulsehouse.llm.scratch import ScratchDirectory, stored
from pulsehouse.llm.tokens import (
    Words,
    to_list_array,
    group_offsets,
    group_indices,
    run_starts,
)
from pulsehouse.operators.joins import lookup_join

_NODE_SCHEMA = "node long, copies long, n_shingles long, anchor long, n_probes long, shingles array<long>"
_MATMUL_BLOCK_COLUMNS = 4096

# Hash bits ignored when counting frequencies. A collision can only overestimate a frequency, so no link is missed.
_UNCOUNTED_BITS = np.uint64(0xFFFF)


@dataclass(frozen=True)
class JaccardRule:
    """Two texts are linked if their `shingle_words`-word shingles have a Jaccard similarity >= `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 75
    group_members: int = 512
    group_shingles: int = 1 << 19
    shard_bytes: int = SHARD_BYTES
    """Larger groups and shards are split. These three limits bound task memory and do not affect the result."""

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )


def jaccard_join(docs: DataFrame, rule: JaccardRule = JaccardRule()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links`, `is_first` and the `document` key for each row.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle forms one shingle.
    `n_links` counts the other rows a row is linked to, including exact duplicates. `component_id` is the smallest id
    in the connected component (null only if all its ids are null), and `is_first` flags that document. A text that is
    null or has no words has no shingles and no links.
    """
    rows = docs.select(
        document_key().alias("document"),
        F.unhex(F.sha2(F.ifnull("text", F.lit("")), 256)),
        "text",
    )
    rows = rows.toDF("document", "digest", "text")
    with ScratchDirectory(docs.sparkSession) as scratch:
        texts = rows.groupBy("digest").agg(
            F.min(
                F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
            ).alias("first"),
            F.count("*").alias("copies"),
            F.any_value("text").alias("text"),
        )
        texts = scratch.store(
            texts.withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "bytes": F.octet_length("text"),
                }
            )
        )
        nodes = scratch.store(_build_nodes(texts, rule))
        links = scratch.store(
            _search_group_pairs(
                scratch.store(build_token_group_matrix(nodes, rule)), rule
            )
        )
        components = connected_components(
            links.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch
        )

        stats = texts.select("digest", "first", "node").join(
            nodes.select("node", "copies", "n_shingles"), "node"
        )
        stats = stats.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        stats = scratch.store(relabel(stats, "node", components))
        canonical_docs = stats.groupBy("node").agg(
            F.min("first").document.alias("leader")
        )
        has_words = F.col("n_shingles") > 0
        canonical_key = F.when(has_words, F.col("leader")).otherwise(F.col("document"))
        result = rows.drop("text").join(
            lookup_join(stats, canonical_docs, ["node"]), "digest"
        )
        return stored(
            result.select(
                "document.doc_id",
                "n_shingles",
                canonical_key.doc_id.alias("component_id"),
                F.when(has_words, F.col("copies") - 1 + F.zeroifnull("links"))
                .otherwise(0)
                .alias("n_links"),
                (canonical_key == F.col("document")).alias("is_first"),
                "document",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep one row for the first document of each `jaccard_join` component. All documents without words are kept."""
    canonical_keys = (
        jaccard_join(docs, rule).where("is_first").select("document").distinct()
    )
    return unpack_rows(
        deduplicate_documents(join_document_results(docs, canonical_keys, "inner"))
    )


def build_token_group_matrix(nodes: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return one row per `group` with its `members`, the `union` of their shingles and their distinct `probes`.

    Nodes are grouped by anchor: the smallest hash among the shingles in the same frequency band as their last probe.
    Similar nodes usually share an anchor, and boilerplate only determines it for texts that are mostly boilerplate.
    """
    nodes = nodes.where(F.col("n_probes") > 0)
    load_factor = F.greatest(
        F.count("*") / rule.group_members,
        F.sum(F.size("shingles")) / rule.group_shingles,
    )
    nodes = lookup_join(
        nodes,
        nodes.groupBy("anchor").agg(F.ceil(load_factor).alias("parts")),
        ["anchor"],
    )
    member = F.struct("node", "copies", "n_shingles", "n_probes", "shingles")
    # A single struct key forces a new shuffle. Otherwise salted groups would keep the join's partitioning by anchor.
    salted_key = F.struct("anchor", F.pmod(F.xxhash64("node"), "parts"))
    groups = nodes.groupBy(salted_key).agg(F.collect_list(member).alias("members"))
    probes = F.transform(
        "members",
        lambda node: F.slice(node.shingles, F.lit(1), node.n_probes.cast("int")),
    )
    return groups.select(
        F.array_min("members.node").alias("group"),
        F.aggregate(
            "members.n_shingles", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("weight"),
        "members",
        F.sort_array(F.array_distinct(F.flatten("members.shingles"))).alias("union"),
        F.array_distinct(F.flatten(probes)).alias("probes"),
    )


def _build_nodes(texts: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return each node with its potentially shared `shingles`, rarest first. The first `n_probes` are its probes."""

    def compute_shingle_sets(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(shard["text"])
        window_starts, shingles = words.windows(rule.shingle_words, keep_short=True)
        offsets = np.searchsorted(window_starts, words.bounds)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        is_distinct = np.zeros(len(shingles) + 1, dtype=bool)
        is_distinct[run_starts(shingles)] = is_distinct[offsets] = True
        return shingles[is_distinct[:-1]], np.diff(np.cumsum(is_distinct)[offsets])

    def count_shingles(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            compute_shingle_sets(shard)[0] | _UNCOUNTED_BITS, return_counts=True
        )

    def build_node_rows(shard: pa.Table, totals: np.ndarray) -> pa.Table:
        shingles, sizes = compute_shingle_sets(shard)
        frequencies = totals[
            np.unique(shingles | _UNCOUNTED_BITS, return_inverse=True)[1]
        ]
        row_indices = group_indices(sizes)
        is_shared = frequencies > 1
        n_shared = np.bincount(row_indices[is_shared], minlength=len(sizes))
        n_probes = np.where(
            sizes > 0, n_shared - (sizes * rule.min_percent + 99) // 100 + 1, 0
        ).clip(0)
        has_probes = n_probes > 0
        selected = np.flatnonzero(is_shared & has_probes[row_indices])
        n_selected = n_shared * has_probes
        sort_keys = row_indices[selected] * 64 + np.frexp(frequencies[selected])[1]
        order = np.argsort(sort_keys, kind="stable")
        sorted_shingles = shingles[selected[order]].view(np.int64)
        sort_keys = sort_keys[order]
        anchors = np.zeros(len(sizes), np.int64)
        last_probes = (group_offsets(n_selected)[:-1] + n_probes - 1)[has_probes]
        anchors[has_probes] = sorted_shingles[
            np.searchsorted(sort_keys, sort_keys[last_probes])
        ]
        columns = {
            "n_shingles": sizes,
            "anchor": anchors,
            "n_probes": n_probes,
            "shingles": to_list_array(sorted_shingles, n_selected),
        }
        return pa.table({"node": shard["node"], "copies": shard["copies"], **columns})

    (text_bytes,) = texts.agg(F.zeroifnull(F.sum("bytes"))).first()
    shards = Shards.deal(
        texts.select("node", "copies", "text"),
        F.col("node"),
        text_bytes,
        rule.shard_bytes,
    )
    return shards.with_counts(count_shingles, build_node_rows, _NODE_SCHEMA)


def _search_group_pairs(matrix: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return one row per group pair and linked `node`, with its count of `links` and its `root` within that pair.

    Each group is also paired with itself. For two different groups, the one with the lower `weight` is the query side.
    """
    postings = matrix.select(
        F.explode("probes").alias("probe"), F.struct("weight", "group").alias("side")
    )
    pairs = (
        postings.toDF("probe", "a")
        .join(postings.toDF("probe", "b"), "probe")
        .where(F.col("a") < F.col("b"))
    )
    pairs = pairs.select(F.col("a.group").alias("visitor"), "b.group").distinct()
    query_df = pairs.join(
        matrix.select(
            F.col("group").alias("visitor"), F.col("members").alias("queries")
        ),
        "visitor",
    )
    inter_group = query_df.join(matrix, "group").select("queries", "members", "union")
    intra_group = matrix.where(F.size("members") > 1).select("members", "union")

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [np.empty((3, 0), np.int64)]
            for queries, members, union in zip(
                batch["queries"], batch["members"], batch["union"]
            ):
                group = _Sets.of(members.values, union.values.to_numpy())
                query_sets = (
                    _Sets.of(queries.values, union.values.to_numpy())
                    if queries.is_valid
                    else group
                )
                results.append(_compute_pair_links(query_sets, group, rule))
            yield pa.record_batch(
                list(np.hstack(results)), names=["node", "root", "links"]
            )

    return inter_group.unionByName(intra_group, allowMissingColumns=True).mapInArrow(
        compare_groups, "node long, root long, links long"
    )


@dataclass(frozen=True)
class _Sets:
    """A sparse matrix with one row per node and one column per shingle in a group's union."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray, union: np.ndarray) -> "_Sets":
        shingles = members.field("shingles").flatten().to_numpy()
        columns = np.searchsorted(union, shingles).clip(max=len(union) - 1)
        in_union = union[columns] == shingles
        rows = group_indices(members.field("shingles").value_lengths().to_numpy())
        node_fields = (
            members.field(name).to_numpy() for name in ("node", "copies", "n_shingles")
        )
        return cls(*node_fields, rows[in_union], columns[in_union])

    def dense(self, first_column: int, width: int) -> np.ndarray:
        in_block = (first_column <= self.columns) & (
            self.columns < first_column + width
        )
        block = np.zeros((len(self.nodes), width), np.float32)
        block[self.rows[in_block], self.columns[in_block] - first_column] = 1
        return block


def _compute_pair_links(queries: _Sets, group: _Sets, rule: JaccardRule) -> np.ndarray:
    """Compute the `_search_group_pairs` output for one group pair, as an array with rows node, root and links."""
    upper_bounds = np.bincount(queries.rows, minlength=len(queries.nodes))
    candidates = np.flatnonzero(
        100 * upper_bounds
        >= rule.min_percent * np.maximum(queries.sizes, group.sizes.min())
    )
    if not len(candidates):
        return np.empty((3, 0), np.int64)
    overlaps = np.zeros((len(candidates), len(group.nodes)), np.int64)
    num_columns = queries.columns.max() + 1
    for start in range(0, num_columns, _MATMUL_BLOCK_COLUMNS):
        width = min(_MATMUL_BLOCK_COLUMNS, num_columns - start)
        overlaps += (
            queries.dense(start, width)[candidates] @ group.dense(start, width).T
        ).astype(np.int64)
    query_nodes = queries.nodes[candidates]
    adjacency = 100 * overlaps >= rule.min_percent * (
        queries.sizes[candidates, None] + group.sizes - overlaps
    )
    roots = _find_bipartite_roots(adjacency, query_nodes, group.nodes)
    if queries is group:
        adjacency &= query_nodes[:, None] < group.nodes
    link_counts = np.concatenate(
        [adjacency @ group.copies, queries.copies[candidates] @ adjacency]
    )
    return np.stack([np.concatenate([query_nodes, group.nodes]), roots, link_counts])[
        :, link_counts > 0
    ]


def _find_bipartite_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest label reachable from each row, followed by each column, of a bipartite adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        new_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(new_left, left):
            return np.concatenate([left, right])
        left = new_left
