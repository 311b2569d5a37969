"""Vectorised tokenisation and 64-bit hashing of words and n-grams, for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables that mark which UTF-8 byte values are part of a word.
NON_SPACE_MASK = bytes(
    not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256)
)
NON_PUNCTUATION_MASK = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

CHUNK_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `target_bytes` of `text`. Rows are never split, even if they are larger."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        for start, end in slices_by_weight(sizes, target_bytes):
            yield batch.slice(start, end - start)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split `weights` into consecutive index ranges, each exceeding `limit` by less than its last element."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    bounds = [*run_starts(offsets // limit).tolist(), len(weights)]
    return zip(bounds, bounds[1:])


@dataclass
class Words:
    """The words of a batch of texts, stored as byte ranges in a shared buffer of newline-terminated texts."""

    buffer: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_mask: bytes = NON_SPACE_MASK, lower: bool = True
    ) -> "Words":
        """Tokenise `texts`, lowercasing A to Z if `lower` is set. Null texts are treated as empty."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        text_bounds = group_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        buffer = b"\n".join([*encoded, b" " * 8])
        is_word_byte = np.frombuffer(buffer.translate(word_mask), dtype=bool)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return cls(
            buffer.lower() if lower else buffer,
            text_bounds,
            edges[0::2].copy(),
            edges[1::2].copy(),
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word offsets per text: text i contains the words in `bounds[i]:bounds[i + 1]`."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return group_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_ranges(self.buffer, self.starts, self.ends)

    def windows(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every n-gram of `size` words within a text.

        With `keep_short`, a non-empty text of fewer than `size` words produces a single n-gram.
        """
        remaining = self.bounds[1:][self.owners] - np.arange(len(self.starts))
        rolling_hashes = self.hashes.copy()
        for offset in range(1, min(size, len(rolling_hashes))):
            head = rolling_hashes[:-offset]
            np.copyto(
                head,
                head * _HASH_MULTIPLIER + self.hashes[offset:],
                where=remaining[:-offset] > offset,
            )
        is_window_start = remaining >= size
        if keep_short:
            is_window_start[self.bounds[:-1][self.counts > 0]] = True
        window_starts = np.flatnonzero(is_window_start)
        return window_starts, mix_hashes(rolling_hashes[window_starts])

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text, including its trailing newline, that are in `byte_values`."""
        is_match = np.frombuffer(
            self.buffer.translate(bytes(byte in byte_values for byte in range(256))),
            dtype=bool,
        )
        return np.diff(np.searchsorted(np.flatnonzero(is_match), self.text_bounds))


def hash_ranges(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length in 8-byte blocks. The buffer needs 8 bytes of padding after the last range."""
    uint64_view = np.ndarray(len(buffer) - 7, dtype="<u8", buffer=buffer, strides=1)
    lengths = ends - starts
    hashes = (
        mix_hashes(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )
    long_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_indices] - 1) // 8
    range_indices = np.repeat(long_indices, extra_block_counts)
    offsets = 8 * (positions_within_groups(extra_block_counts) + 1)
    blocks = (
        uint64_view[starts[range_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - offsets, 8)]
    )
    hashes[long_indices] += np.add.reduceat(
        combine_hashes(offsets.view(np.uint64), blocks),
        group_offsets(extra_block_counts)[:-1],
    )
    return mix_hashes(hashes)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively, using the constants of the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the hash of each ordered pair of hashes."""
    return mix_hashes(first * _HASH_MULTIPLIER + second)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort `hashes`. For speed, a plain sort with each index in the low bits nearly sorts them first."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def dense_ranks(hashes: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each hash in ascending order."""
    order = argsort_hashes(hashes)
    ranks = np.zeros(len(hashes), np.int32)
    sorted_hashes = hashes[order]
    ranks[order[1:]] = np.cumsum(
        sorted_hashes[1:] != sorted_hashes[:-1], dtype=np.int32
    )
    return ranks


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group, given the sizes of consecutive groups."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Convert consecutive groups of `values` to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(group_offsets(counts), pa.int32()), pa.array(values)
    )
