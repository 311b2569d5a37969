"""Task-sized subtrees of a suffix tree: sharding their occurrences for the shuffle, building and serialising them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pulsehouse.llm.key_counts import pack_numbers, unpack_numbers
from pulsehouse.llm.tokens import (
    to_list_array,
    combine_hashes,
    argsort_hashes,
    group_indices,
    run_starts,
)

ROOT_STATE = 1
# Sentinel for a state whose context would extend before the start of its text.
NO_STATE = np.uint64(3)
SMOOTHING_STRENGTHS = [4.0**power for power in range(-1, 10)]

PATH_BATCH_SCHEMA = "shard long, depths binary, paths binary"
LEVEL_COLUMN_TYPES = {
    "state": "long",
    "parent": "long",
    "total": "long",
    "divergence": "double",
    "strength": "double",
}
PACKED_COUNTS_SCHEMA = "states binary, sizes binary, tokens binary, counts binary"
SUBTREE_SCHEMA = ", ".join(
    [
        "depth array<long>",
        *(f"{name} array<{dtype}>" for name, dtype in LEVEL_COLUMN_TYPES.items()),
        PACKED_COUNTS_SCHEMA,
    ]
)


@dataclass(frozen=True)
class Occurrences:
    """Tokens with their preceding `contexts` (one row per depth, from 1) and the `depths` of their subtree roots."""

    tokens: np.ndarray
    contexts: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(cls, path_batches: pa.Table) -> "Occurrences":
        """Deserialise and concatenate the occurrences in rows produced by `parcels`."""
        depths = [
            np.frombuffer(value.as_buffer(), np.uint16)
            for value in path_batches["depths"]
        ]
        paths = [
            np.frombuffer(value.as_buffer(), np.uint64)
            for value in path_batches["paths"]
        ]
        paths = np.hstack(
            [
                path.reshape(-1, len(batch_depths))
                for path, batch_depths in zip(paths, depths)
            ]
        )
        return cls(paths[0], paths[1:], np.concatenate(depths))

    def parcels(
        self, num_shards: int, pass_index: int, num_passes: int
    ) -> list[pa.RecordBatch]:
        """Serialise the occurrences of one pass, hash-partitioned into shards by their subtree's root state."""
        subtree_roots = np.full(len(self.tokens), NO_STATE)
        for depth, states in enumerate(self.contexts[: self.depths.max()], 1):
            np.copyto(subtree_roots, states, where=self.depths == depth)
        selected_indices = np.flatnonzero(
            (assign_passes(subtree_roots, num_passes) == pass_index)
            & (subtree_roots != NO_STATE)
        )
        if not len(selected_indices):
            return []
        shard_ids = ((subtree_roots[selected_indices] >> 32) * num_shards >> 32).astype(
            np.min_scalar_type(num_shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        starts = run_starts(shard_ids[order])
        indices_by_shard = np.split(selected_indices[order], starts[1:])
        depths = [self.depths[indices].tobytes() for indices in indices_by_shard]
        paths = [
            self.tokens[indices].tobytes()
            + self.contexts.take(indices, axis=1).tobytes()
            for indices in indices_by_shard
        ]
        return [
            pa.record_batch(
                {
                    "shard": shard_ids[order[starts]].astype(np.int64),
                    "depths": depths,
                    "paths": paths,
                }
            )
        ]

    def backoff_keys(self) -> np.ndarray:
        """Return the combined hash of each token and the parent state of its subtree root."""
        parent_states = np.full(len(self.tokens), ROOT_STATE, np.uint64)
        deep_indices = np.flatnonzero(self.depths > 1)
        parent_states[deep_indices] = self.contexts[
            self.depths[deep_indices] - 2, deep_indices
        ]
        return combine_hashes(parent_states, self.tokens)

    def grow(
        self, backoff_probs: np.ndarray, min_count: int, min_divergence: float
    ) -> pa.Table:
        """Build and prune the subtrees, returning one row with the retained states and their counts.

        `backoff_probs` holds each token's leave-one-out probability under the parent state of its subtree root.
        """
        indices = np.empty(0, np.int64)
        backoff_probs = backoff_probs.copy()
        levels = []
        for depth, states in enumerate(self.contexts, 1):
            indices = np.concatenate(
                [
                    indices[states[indices] != NO_STATE],
                    np.flatnonzero(self.depths == depth),
                ]
            )
            order, _, totals = _group_equal_hashes(states[indices])
            indices = indices[order[np.repeat(totals >= min_count, totals)]]
            totals = totals[totals >= min_count]
            state_indices = group_indices(totals)
            tokens = self.tokens[indices]
            last_indices = indices[np.cumsum(totals) - 1]
            # Put the state index in the high bits so that each state's tokens stay contiguous after sorting.
            shift = len(totals).bit_length()
            order, starts, counts = _group_equal_hashes(
                state_indices.view(np.uint64) << 64 - shift | tokens >> shift
            )
            indices = indices[order]
            state_indices = state_indices[starts]
            tokens = tokens[order[starts]]
            parent_probs = backoff_probs[indices[starts]]
            divergences, strengths = _select_best_strengths(
                state_indices, counts, parent_probs, totals
            )
            leave_one_out_probs = (
                counts - 1 + parent_probs * strengths[state_indices]
            ) / (totals - 1 + strengths)[state_indices]
            backoff_probs[indices] = np.repeat(leave_one_out_probs, counts)
            parents = (
                self.contexts[depth - 2, last_indices].view(np.int64)
                if depth > 1
                else np.full(len(totals), ROOT_STATE)
            )
            level = (
                np.full(len(totals), depth),
                states[last_indices].view(np.int64),
                parents,
                totals,
                divergences,
                strengths,
            )
            levels.append(
                (
                    dict(zip(["depth", *LEVEL_COLUMN_TYPES], level)),
                    state_indices,
                    tokens,
                    counts,
                )
            )

        retained_levels = []
        next_token_counts = []
        required_parents = np.empty(0, np.int64)
        for level, state_indices, tokens, counts in reversed(levels):
            keep_mask = (level["divergence"] >= min_divergence) | np.isin(
                level["state"], required_parents
            )
            indices = np.flatnonzero(keep_mask[state_indices])
            required_parents = level["parent"][keep_mask]
            retained_levels.append([values[keep_mask] for values in level.values()])
            next_token_counts.append(
                (
                    level["state"][state_indices[indices]],
                    tokens[indices],
                    counts[indices],
                )
            )
        state_columns = [
            to_list_array(values, [len(values)])
            for values in map(np.concatenate, zip(*retained_levels))
        ]
        return pa.table(
            dict(zip(["depth", *LEVEL_COLUMN_TYPES], state_columns))
            | pack_counts(*map(np.concatenate, zip(*next_token_counts)))
        )


def assign_passes(hashes: np.ndarray, num_passes: int) -> np.ndarray:
    """Return the index of the pass that processes each hash."""
    return hashes.astype(np.uint8).astype(np.uint16) * num_passes >> 8


def pack_counts(
    states: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> dict[str, list[bytes]]:
    """Serialise the next-token counts of multiple states into one `PACKED_COUNTS_SCHEMA` row."""
    starts = run_starts(states)
    return {
        "states": [states[starts].tobytes()],
        "sizes": [pack_numbers(np.diff(starts, append=len(states)))],
        "tokens": [tokens.tobytes()],
        "counts": [pack_numbers(counts)],
    }


def unpack_counts(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialise a `PACKED_COUNTS_SCHEMA` row into states, tokens and counts."""
    states, tokens = (
        np.frombuffer(row[name][0].as_py(), np.uint64) for name in ("states", "tokens")
    )
    return (
        np.repeat(states, unpack_numbers(row["sizes"][0]).view(np.int64)),
        tokens,
        unpack_numbers(row["counts"][0]),
    )


def _group_equal_hashes(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of `hashes`, and the start and length of each run of equal values in that order."""
    order = argsort_hashes(hashes)
    starts = run_starts(hashes[order])
    return order, starts, np.diff(starts, append=len(hashes))


def _select_best_strengths(
    state_indices: np.ndarray,
    counts: np.ndarray,
    backoff_probs: np.ndarray,
    totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's maximum leave-one-out divergence from its parent and the largest strength that attains it."""
    is_singleton = counts == 1
    singleton_counts = np.bincount(state_indices[is_singleton], minlength=len(totals))
    state_indices = state_indices[~is_singleton]
    counts = counts[~is_singleton]
    backoff_probs = backoff_probs[~is_singleton]
    best_divergences = np.full(len(totals), -np.inf)
    best_strengths = np.zeros(len(totals))
    for strength in SMOOTHING_STRENGTHS:
        log_ratio_sums = np.bincount(
            state_indices,
            counts * np.log((counts - 1 + backoff_probs * strength) / backoff_probs),
            len(totals),
        )
        divergences = np.round(
            (log_ratio_sums + singleton_counts * np.log(strength)) / totals
            - np.log(totals - 1 + strength),
            6,
        )
        best_strengths[divergences >= best_divergences] = strength
        best_divergences = np.maximum(best_divergences, divergences)
    return best_divergences, best_strengths
