"""A word-level probabilistic suffix tree, for scoring how predictable texts are.

A *state* is a sequence of preceding tokens; its parent drops the oldest token, and the root is empty. Tokens are
words split on ASCII whitespace, with A to Z lowercased, plus an end token, which also precedes the first word.
States and tokens are identified by 64-bit hashes. Each state's counts are smoothed towards its parent,

    P(token | state) = (count + strength * P(token | parent)) / (total + strength),

and the root adds 0.5 to every count, with one extra pseudocount of 0.5 shared by all unseen tokens.

A state is a candidate if it occurs at least `min_count` times, regardless of corpus size. The few *frequent* states,
which are too large for one task, are counted level by level with joins. Below them the tree splits into subtrees, and
one shuffle sends all occurrences of a subtree to the task that grows it. Both paths produce the same results.

States and next-token counts both grow with the corpus, so they stay distributed and are looked up through `Shards`.
Their shuffles are several times the size of the text, so each step runs in multiple passes on a large corpus.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.llm.key_counts import (
    SHARD_BYTES,
    Shards,
    pack_numbers,
    aggregate_count_requests,
    unpack_numbers,
)
from pulsehouse.llm.scratch import ScratchDirectory, stored, write_table
from pulsehouse.llm.subtrees import (
    SUBTREE_SCHEMA,
    LEVEL_COLUMN_TYPES,
    NO_STATE,
    PACKED_COUNTS_SCHEMA,
    PATH_BATCH_SCHEMA,
    ROOT_STATE,
    SMOOTHING_STRENGTHS,
    Occurrences,
    pack_counts,
    assign_passes,
    unpack_counts,
)
from pulsehouse.llm.tokens import (
    Words,
    group_offsets,
    split_batches,
    combine_hashes,
    dense_ranks,
    argsort_hashes,
    run_starts,
)
from pulsehouse.operators.joins import union_all
from pulsehouse.session import new_scratch_path

_END_TOKEN = np.uint64(2)
# Lookup values are encoded as a count times this, plus the 1-based index of a retained state's smoothing strength.
_NUM_STRENGTH_CHOICES = len(SMOOTHING_STRENGTHS) + 1
# A state is frequent once it reaches this many occurrences, or this fraction of all tokens.
_FREQUENT_STATE_THRESHOLD = 1 << 19
_COMMON_SHARE = 1 / 128
_CACHED_TOKENS = 1 << 13
_BATCHES_PER_ROW = 50
_MIN_PASS_BYTES = 32 << 20
_MAX_PASSES = 4


@dataclass(frozen=True)
class TreeSettings:
    """Limits on candidate states, and the minimum divergence from the parent (in nats) needed to retain a state."""

    max_depth: int = 3
    min_count: int = 5
    min_divergence: float = 0.05


@dataclass(frozen=True)
class SuffixTree:
    """A trained probabilistic suffix tree model."""

    levels: list[DataFrame]
    """The retained states at depth 1, 2, ..., with columns `state`, `parent`, `total`, `strength` and `divergence`."""
    packed_counts: DataFrame
    """The packed form of `counts`, with a few hundred thousand entries per row."""
    train_tokens: int
    vocabulary: int

    @property
    def counts(self) -> DataFrame:
        """`state`, `token` and `count` for every token that followed the root or a retained state."""

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                yield pa.record_batch(
                    [column.view(np.int64) for column in unpack_counts(row)],
                    ["state", "token", "count"],
                )

        return self.packed_counts.mapInArrow(
            unpack_batches, "state long, token long, count long"
        )

    @property
    def root_mass(self) -> float:
        """The denominator of the root's probabilities."""
        return _smoothed_root_total(self.train_tokens, self.vocabulary)


def train_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Train a suffix tree on the `text` column. Null texts are treated as empty, and rows are not deduplicated.

    A state's divergence is the mean log ratio of its leave-one-out probabilities to its parent's. Unlike the plain
    Kullback-Leibler estimate, this does not reward a state for memorising rare words. The smoothing strength is
    selected by the same metric. A state is retained if it or any of its descendants reaches `min_divergence`.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        shards, num_passes = _tokenise_shards(docs, SHARD_BYTES, scratch)
        root = scratch.store(_count_tokens(shards))
        num_tokens, vocab_size = root.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        frequent_threshold = max(
            settings.min_count,
            min(_FREQUENT_STATE_THRESHOLD, math.ceil(num_tokens * _COMMON_SHARE)),
        )
        leave_one_out_prob = (F.col("count") - 0.5) / (
            _smoothed_root_total(num_tokens, vocab_size) - 1
        )
        backoffs = [root.withColumn("left_out", leave_one_out_prob)]
        # Token is part of the join key with the parent's counts, so every level is split into the same passes by token.
        parents = _split_by_pass(backoffs[0], "token", num_passes)
        level_counts, levels, frequent_states = [[root]], [], []
        for depth in range(1, settings.max_depth + 1):
            candidates = _find_frequent_states(
                union_all(level_counts[-1]), frequent_threshold
            )
            if not len(candidates):
                break
            frequent_states.append(candidates)
            with ScratchDirectory(docs.sparkSession) as level_scratch:
                partial = level_scratch.store(
                    _count_next_tokens_per_shard(shards, candidates, depth)
                )
                joined = map(
                    _with_backoff,
                    _split_by_pass(partial, "token", num_passes),
                    parents,
                    itertools.repeat(depth),
                )
                level_counts.append([scratch.store(part) for part in joined])
            levels.append(
                scratch.store(_compute_best_divergence(union_all(level_counts[-1])))
            )
            parents = [_to_parent_counts(part, levels[-1]) for part in level_counts[-1]]
            backoffs.append(_to_parent_counts(union_all(level_counts[-1]), levels[-1]))
        subtrees = _grow_subtrees(
            shards, num_passes, frequent_states, union_all(backoffs), settings, scratch
        )
        rare_states = subtrees.select(
            F.inline(F.arrays_zip("depth", *LEVEL_COLUMN_TYPES))
        )
        rare_states = [
            rare_states.where(F.col("depth") == depth).drop("depth")
            for depth in range(1, settings.max_depth + 1)
        ]
        levels = [
            union_all([rare_level, *levels[i : i + 1]])
            for i, rare_level in enumerate(rare_states)
        ]
        levels = _prune(levels, settings.min_divergence)
        retained = [
            F.broadcast(level.where(F.col("total") >= frequent_threshold))
            for level in levels
        ]
        retained_counts = [
            union_all(parts).join(level, "state", "left_semi")
            for parts, level in zip(level_counts[1:], retained)
        ]
        counts = stored(_to_packed_rows(union_all([root, *retained_counts])))
        return SuffixTree(
            levels,
            counts.union(subtrees.select(*counts.columns)),
            num_tokens,
            vocab_size,
        )


def score_texts(
    docs: DataFrame, tree: SuffixTree, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Compute the log10 probability of each row's text.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (using only the root),
    `score` (predicting each token from the longest retained state that precedes it) and the `perplexity`
    of `score`. A null or blank text consists of only the end token.
    """
    max_depth = len(tree.levels)
    root_mass = tree.root_mass

    def prepare_shard(
        shard: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text lengths, the tokens, and each token's context states and lookup pass."""
        tokens, lengths = _unpack_shard(shard)
        return (
            lengths,
            tokens,
            _context_states(tokens, lengths, max_depth),
            assign_passes(tokens, num_passes),
        )

    def run_lookup_pass(pass_id: int) -> DataFrame:
        def build_request(shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            _, tokens, contexts, pass_ids = prepare_shard(shard)
            return _build_lookup_request(
                _token_keys_by_depth(
                    np.flatnonzero(pass_ids == pass_id), tokens, contexts
                )
            )

        def encode_model_counts(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            states, tokens, counts = unpack_counts(row)
            indices = np.flatnonzero(assign_passes(tokens, num_passes) == pass_id)
            keys = combine_hashes(states[indices], tokens[indices])
            order = argsort_hashes(keys)
            return keys[order], counts[indices[order]] * _NUM_STRENGTH_CHOICES

        model = Shards(
            tree.packed_counts.withColumn("shard", F.lit(None).cast("long")),
            shards.count,
        )
        replies = aggregate_count_requests(
            union_all(
                [
                    shards.parcels(build_request),
                    model.parcels(encode_model_counts),
                    *encoded_states,
                ]
            )
        )
        return scratch.store(replies).withColumn(
            "bucket", F.col("bucket") + pass_id * shards.count
        )

    def score_shard(shard: pa.Table, replies: np.ndarray) -> pa.Table:
        lengths, tokens, contexts, pass_ids = prepare_shard(shard)
        encoded = np.empty(contexts.shape, np.int64)
        for pass_id in range(num_passes):
            indices = np.flatnonzero(pass_ids == pass_id)
            ranks = dense_ranks(_token_keys_by_depth(indices, tokens, contexts))
            encoded[:, indices], replies = (
                replies[ranks].reshape(1 + max_depth, -1),
                replies[ranks.max(initial=-1) + 1 :],
            )
        counts, strength_ids = _decode_states(encoded)
        root_counts = counts[0]
        text_starts = group_offsets(lengths)[:-1]
        probs = (root_counts + 0.5) / root_mass
        base_scores = np.add.reduceat(np.log10(probs), text_starts)
        for depth in range(max_depth):
            prev = np.flatnonzero(np.roll(strength_ids[depth], 1)) - 1
            indices = prev + 1
            totals = counts[depth, prev]
            strengths = np.take(SMOOTHING_STRENGTHS, strength_ids[depth, prev] - 1)
            probs[indices] = (
                counts[depth + 1, indices] + strengths * probs[indices]
            ) / (totals + strengths)
        num_known = np.add.reduceat(root_counts > 0, text_starts, dtype=np.int64)
        scores = {
            "base_score": base_scores,
            "score": np.add.reduceat(np.log10(probs), text_starts),
        }
        return pa.table(
            {
                "doc_id": shard["doc_ids"][0].values,
                "n_tokens": lengths,
                "n_known": num_known,
                **scores,
            }
        )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    with ScratchDirectory(docs.sparkSession) as scratch:
        shards, num_passes = _tokenise_shards(docs, shard_bytes, scratch)
        encoded_states = (
            [
                scratch.store(
                    shards.deliveries(_encode_states(tree.levels), _get_state_hashes)
                )
            ]
            if max_depth
            else []
        )
        scored = stored(
            shards.with_replies(
                union_all(map(run_lookup_pass, range(num_passes))), score_shard, schema
            )
        )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _tokenise_shards(
    docs: DataFrame, shard_bytes: int, scratch: ScratchDirectory
) -> tuple[Shards, int]:
    """Tokenise the texts once and store one row per shard. Return the shards and the number of passes for their size."""

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, shard_bytes):
            tokens, lengths = _flatten_tokens(chunk["text"])
            codes, unique_tokens = pd.factorize(tokens, size_hint=len(tokens) // 8)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"]
                    ),
                    "bytes": [
                        pc.sum(pc.binary_length(chunk["text"]), min_count=0).as_py()
                    ],
                    "lengths": [pack_numbers(lengths)],
                    "words": [unique_tokens.tobytes()],
                    "numbers": [pack_numbers(codes)],
                }
            )

    schema = (
        "doc_ids array<long>, bytes long, lengths binary, words binary, numbers binary"
    )
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenise_batches, schema
    )
    rows = scratch.store(rows.withColumn("shard", F.monotonically_increasing_id()))
    (text_bytes,) = rows.agg(F.zeroifnull(F.sum("bytes"))).first()
    num_buckets = max(
        math.ceil(text_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return Shards(rows, num_buckets), min(
        max(math.ceil(text_bytes / _MIN_PASS_BYTES), 1), _MAX_PASSES
    )


def _unpack_shard(shard: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode a shard from `_tokenise_shards` into the tokens and lengths that `_flatten_tokens` produced."""
    codes, lengths = (
        unpack_numbers(shard[name][0]).view(np.int64) for name in ("numbers", "lengths")
    )
    return np.frombuffer(shard["words"][0].as_py(), np.uint64)[codes], lengths


def _grow_subtrees(
    shards: Shards,
    num_passes: int,
    frequent_states: list[np.ndarray],
    backoffs: DataFrame,
    settings: TreeSettings,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the retained states below the root and each depth's `frequent_states`, whose counts are in `backoffs`."""
    spark = backoffs.sparkSession
    if settings.max_depth < 1:
        return spark.createDataFrame([], SUBTREE_SCHEMA)
    num_buckets = max(
        math.ceil(shards.count / num_passes), spark.sparkContext.defaultParallelism
    )

    def partition_occurrences(pass_id: int) -> Shards:
        def emit_occurrences(shard: pa.RecordBatch) -> list[pa.RecordBatch]:
            tokens, lengths = _unpack_shard(shard)
            contexts = _context_states(tokens, lengths, settings.max_depth)[1:]
            depths = np.ones(len(tokens), np.uint16)
            indices = np.arange(len(tokens))
            for states, known_states in zip(contexts, frequent_states):
                indices = indices[_known_state_indices(states[indices], known_states)]
                depths[indices] += 1
            return Occurrences(tokens, contexts, depths).parcels(
                num_buckets, pass_id, num_passes
            )

        return Shards(shards.each(emit_occurrences, PATH_BATCH_SCHEMA), num_buckets)

    def build_request(path_batches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _build_lookup_request(Occurrences.of(path_batches).backoff_keys())

    def grow_partition(path_batches: pa.Table, replies: np.ndarray) -> pa.Table:
        occurrences = Occurrences.of(path_batches)
        backoff_probs = replies.view(np.float64)[
            dense_ranks(occurrences.backoff_keys())
        ]
        return occurrences.grow(
            backoff_probs, settings.min_count, settings.min_divergence
        )

    parts = list(map(partition_occurrences, range(num_passes)))
    # The lookup never adds anything to a probability, so its bits can safely be passed as an integer count.
    backoff_lookup = parts[0].deliveries(
        backoffs.select("state", "token", F.col("left_out").alias("count")),
        _state_token_keys,
    )
    backoff_lookup = scratch.store(backoff_lookup)
    return _materialise_sequentially(
        part.with_counts(build_request, grow_partition, SUBTREE_SCHEMA, backoff_lookup)
        for part in parts
    )


def _split_by_pass(rows: DataFrame, column: str, num_passes: int) -> list[DataFrame]:
    """Split the rows into one DataFrame per pass. `column` should be uniformly distributed."""
    return [
        rows.where(F.pmod(column, num_passes) == pass_id)
        for pass_id in range(num_passes)
    ]


def _materialise_sequentially(parts: Iterable[DataFrame]) -> DataFrame:
    """Append the parts to one persisted table in turn, so only one part's shuffle files are on disk at a time."""
    first, *rest = parts
    path = new_scratch_path(first.sparkSession, "result")
    for part in (first, *rest):
        table = write_table(part, path, mode="append")
    return table


def _to_packed_rows(counts: DataFrame) -> DataFrame:
    """Pack the `state`, `token` and `count` columns into `PACKED_COUNTS_SCHEMA` rows."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in itertools.batched(batches, _BATCHES_PER_ROW):
            yield pa.record_batch(
                pack_counts(
                    *[
                        column.to_numpy()
                        for column in pa.Table.from_batches(batch_group).columns
                    ]
                )
            )

    return counts.select("state", "token", "count").mapInArrow(
        pack_batches, PACKED_COUNTS_SCHEMA
    )


def _build_lookup_request(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    keys = keys[run_starts(keys)]
    return keys, np.zeros_like(keys)


def _state_token_keys(counts: pa.Table) -> np.ndarray:
    """Hash each (state, next token) pair. The hash also identifies the state that the pair forms at the next level."""
    return combine_hashes(
        counts["state"].to_numpy().view(np.uint64),
        counts["token"].to_numpy().view(np.uint64),
    )


def _token_keys_by_depth(
    at: np.ndarray, tokens: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return each depth's lookup keys for the tokens at indices `at`. A key is also the next token's state one level deeper."""
    tokens = tokens[at]
    return np.concatenate([combine_hashes(states[at], tokens) for states in contexts])


def _encode_states(levels: list[DataFrame]) -> DataFrame:
    """Encode the total and smoothing strength of each retained `state` as a single lookup value in `count`."""
    encoded = F.col("total") * _NUM_STRENGTH_CHOICES + F.array_position(
        F.lit(SMOOTHING_STRENGTHS), F.col("strength")
    )
    return union_all(levels).select("state", encoded.alias("count"))


def _get_state_hashes(rows: pa.Table) -> np.ndarray:
    return rows["state"].to_numpy().view(np.uint64)


def _decode_states(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode, per depth and token, the count and the strength index of the state the token completes (0 if not retained).

    That state's total equals the count. If the preceding state is also retained, the lookup sums the two, so it is halved.
    """
    counts, strength_ids = np.divmod(numbers, _NUM_STRENGTH_CHOICES)
    double_counted = strength_ids > 0
    double_counted[1:] &= np.roll(double_counted[:-1], 1, axis=1)
    return counts >> double_counted, strength_ids


def _smoothed_root_total(tokens: int, vocab_size: int) -> float:
    return tokens + 0.5 * (vocab_size + 1)


def _flatten_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all tokens and the token count of each text."""
    words = Words.of(texts)
    return np.insert(words.hashes, words.bounds[1:], _END_TOKEN), words.counts + 1


def _context_states(
    tokens: np.ndarray, lengths: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return the state preceding each token, with one row per depth from 0 to `max_depth`."""
    text_starts = group_offsets(lengths)[:-1]
    contexts = np.empty((1 + max_depth, len(tokens)), np.uint64)
    contexts[0] = ROOT_STATE
    for depth, (parent_states, states) in enumerate(itertools.pairwise(contexts), 1):
        states[:1] = combine_hashes(parent_states[-1:], tokens[-1:])
        for start in range(0, len(tokens), _CACHED_TOKENS):
            chunk = slice(start, start + _CACHED_TOKENS)
            states[1:][chunk] = combine_hashes(
                parent_states[:-1][chunk], tokens[:-1][chunk]
            )
        for position in range(depth - 1):
            states[text_starts[lengths > position] + position] = NO_STATE
    return contexts


def _known_state_indices(states: np.ndarray, known_states: np.ndarray) -> np.ndarray:
    """Return the indices of the `states` that appear in `known_states`."""
    return np.flatnonzero(pd.Index(known_states).get_indexer(states) >= 0)


def _count_state_token_pairs(**columns: np.ndarray) -> pa.Table:
    """Return one row of `columns` per distinct (`state`, `token`) pair, with its `count`."""
    keys = combine_hashes(columns["state"], columns["token"])
    order = argsort_hashes(keys)
    starts = run_starts(keys[order])
    distinct = {
        name: values[order[starts]].view(np.int64) for name, values in columns.items()
    }
    return pa.table({**distinct, "count": np.diff(starts, append=len(keys))})


def _count_tokens(shards: Shards) -> DataFrame:
    """Return `state`, `token` and `count` for the root, pre-aggregating each shard before the shuffle."""

    def count_shard(shard: pa.RecordBatch) -> list[pa.RecordBatch]:
        tokens, counts = np.unique(
            _unpack_shard(shard)[0].view(np.int64), return_counts=True
        )
        return [pa.record_batch({"token": tokens, "count": counts})]

    counts = (
        shards.each(count_shard, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    return counts.select(
        F.lit(ROOT_STATE).cast("long").alias("state"), "token", "count"
    )


def _count_next_tokens_per_shard(
    shards: Shards, candidates: np.ndarray, depth: int
) -> DataFrame:
    """Return `state`, `parent`, `token` and `count` per shard for the frequent states at `depth`."""

    def count_shard(shard: pa.RecordBatch) -> list[pa.RecordBatch]:
        tokens, lengths = _unpack_shard(shard)
        parents, states = _context_states(tokens, lengths, depth)[-2:]
        indices = _known_state_indices(states, candidates)
        counts = _count_state_token_pairs(
            state=states[indices], parent=parents[indices], token=tokens[indices]
        )
        # Sort by state, since runs of equal values compress much better on disk.
        return counts.take(
            argsort_hashes(counts["state"].to_numpy().view(np.uint64))
        ).to_batches()

    return shards.each(count_shard, "state long, parent long, token long, count long")


def _with_backoff(partial: DataFrame, parents: DataFrame, depth: int) -> DataFrame:
    """Sum the per-shard counts and join the parent's leave-one-out probability for each token.

    The aggregation and join share one shuffle, except at depth 1, where frequent tokens would skew the partitions.
    """
    if depth > 1:
        partial = partial.repartition("token", "parent")
    counts = partial.groupBy("state", "parent", "token").agg(
        F.sum("count").alias("count")
    )
    backoff = parents.select(
        F.col("state").alias("parent"), "token", F.col("left_out").alias("backoff")
    )
    return counts.join(backoff, ["token", "parent"])


def _to_parent_counts(counts: DataFrame, level: DataFrame) -> DataFrame:
    """Add leave-one-out probabilities (`left_out`) to the counts of a level's frequent states."""
    joined = counts.join(
        F.broadcast(level.select("state", "total", "strength")), "state"
    )
    return joined.withColumn(
        "left_out",
        _leave_one_out_numerator(F.col("strength")) / F.expr("total - 1 + strength"),
    )


def _find_frequent_states(counts: DataFrame, frequent_threshold: int) -> np.ndarray:
    """Collect the next level's frequent states from frequent (state, token) pairs. There are at most a few per shard."""
    is_within_text = (F.col("token") != int(_END_TOKEN)) | (
        F.col("state") == ROOT_STATE
    )
    rows = (
        counts.where((F.col("count") >= frequent_threshold) & is_within_text)
        .select("state", "token")
        .collect()
    )
    return combine_hashes(*np.array(rows, np.int64).reshape(-1, 2).view(np.uint64).T)


def _leave_one_out_numerator(strength: Column | float) -> Column:
    """Return the numerator of a token's probability with one of its occurrences left out."""
    return F.col("count") - 1 + F.col("backoff") * strength


def _compute_best_divergence(counts: DataFrame) -> DataFrame:
    """Select the smoothing strength that maximises each state's leave-one-out divergence from its parent."""
    total = F.sum("count")

    def evaluate_strength(strength: float) -> Column:
        # Most tokens follow a state only once. Leaving that out keeps just the backoff term, so no per-row log is needed.
        log_ratio = F.col("count") * F.log(
            _leave_one_out_numerator(strength) / F.col("backoff")
        )
        log_ratio_sum = F.sum(
            F.when(F.col("count") == 1, math.log(strength)).otherwise(log_ratio)
        )
        divergence = F.round(log_ratio_sum / total - F.log(total - 1 + strength), 6)
        return F.struct(
            divergence.alias("divergence"), F.lit(strength).alias("strength")
        )

    state_stats = counts.groupBy("state", "parent").agg(
        total.alias("total"),
        F.greatest(*map(evaluate_strength, SMOOTHING_STRENGTHS)).alias("best"),
    )
    return state_stats.select("state", "parent", "total", "best.*")


def _prune(levels: list[DataFrame], min_divergence: float) -> list[DataFrame]:
    retained = []
    meets_threshold = F.col("divergence") >= min_divergence
    for level in reversed(levels):
        pruned_level = level.where(meets_threshold)
        if retained:
            required_parents = (
                retained[0].select(F.col("parent").alias("state")).distinct()
            )
            pruned_level = pruned_level.unionByName(
                level.where(~meets_threshold).join(
                    required_parents, "state", "left_semi"
                )
            )
        retained.insert(0, stored(pruned_level))
    return [level for level in retained if not level.isEmpty()]
