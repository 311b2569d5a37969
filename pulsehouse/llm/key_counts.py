"""Compute corpus-wide counts of hashed keys and return them to the document shards that request them.

A corpus has roughly as many distinct n-grams as words, so the counts are too large to broadcast and too expensive to
shuffle as one row per key. Instead, documents are partitioned into shards and keys into buckets. Each shard sends
each bucket one request with its distinct keys and receives their counts in the same order. A key is shuffled once
per shard, regardless of its frequency.
"""

import itertools
import math
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.llm.tokens import group_offsets, dense_ranks, argsort_hashes, run_starts

SHARD_BYTES = 6 << 20

_REQUEST_DDL = "shard long, bucket int, keys binary, counts binary"
_REQUEST_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "bucket": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_BATCHES_PER_FLUSH = 100
_HEADER_FORMAT = "<IB"


@dataclass(frozen=True)
class Shards:
    """Documents partitioned by a `shard` id below `count`. The number of key buckets equals the number of shards."""

    docs: DataFrame
    count: int

    @classmethod
    def deal(
        cls,
        docs: DataFrame,
        shard_key: Column,
        text_bytes: int,
        shard_bytes: int = SHARD_BYTES,
    ) -> "Shards":
        """Hash-partition documents totalling `text_bytes` on `shard_key` into shards of about `shard_bytes`."""
        num_shards = max(
            math.ceil(text_bytes / shard_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            docs.withColumn("shard", F.pmod(F.xxhash64(shard_key), num_shards)),
            num_shards,
        )

    def with_counts(
        self,
        count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        transform: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
        precomputed_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `transform(shard, totals)` to each shard and return the resulting rows.

        `count_keys(shard)` returns the shard's distinct keys in ascending order and its partial counts for them.
        `totals` holds the counts of those keys summed over all shards and `precomputed_counts` (see `deliveries`).
        """
        num_buckets = self.count

        def build_shard_requests(shard: pa.Table) -> pa.Table:
            return _build_requests(
                shard["shard"][0].as_py(), *count_keys(shard), num_buckets
            )

        requests = self.docs.groupBy("shard").applyInArrow(
            build_shard_requests, _REQUEST_DDL
        )
        if precomputed_counts is not None:
            requests = requests.unionByName(precomputed_counts)
        return self.with_replies(aggregate_count_requests(requests), transform, schema)

    def parcels(
        self, count_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Build count requests for single-row shards, without a shuffle. A null `shard` gets no response."""
        num_buckets = self.count
        return self.each(
            lambda row: _build_requests(
                row["shard"][0].as_py(), *count_keys(row), num_buckets
            ).to_batches(),
            _REQUEST_DDL,
        )

    def with_replies(
        self,
        responses: DataFrame,
        transform: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `transform(shard, totals)` to each shard, with the totals from `responses` ordered by `bucket`."""

        def transform_shard(shard: pa.Table, shard_responses: pa.Table) -> pa.Table:
            totals = [
                unpack_numbers(counts)
                for counts in shard_responses.sort_by("bucket")["counts"]
            ]
            return transform(
                shard, np.concatenate([np.empty(0, np.uint64), *totals]).view(np.int64)
            )

        return (
            self.docs.groupBy("shard")
            .cogroup(responses.groupBy("shard"))
            .applyInArrow(transform_shard, schema)
        )

    def each(
        self, transform: Callable[[pa.RecordBatch], list[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply `transform` to each single-row shard and return the resulting rows."""

        def transform_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from transform(batch.slice(i, 1))

        return self.docs.mapInArrow(transform_rows, schema)

    def deliveries(
        self, counts: DataFrame, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Convert the `count` column of a stored table into requests with a null `shard`, which get no response."""
        num_buckets = self.count

        def encode_counts(table: pa.Table) -> list[pa.RecordBatch]:
            keys = extract_keys(table)
            order = argsort_hashes(keys)
            return _build_requests(
                None,
                keys[order],
                table["count"].to_numpy().view(np.uint64)[order],
                num_buckets,
            ).to_batches()

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in itertools.batched(batches, _BATCHES_PER_FLUSH):
                yield from encode_counts(pa.Table.from_batches(chunk))

        return counts.mapInArrow(encode_partition, _REQUEST_DDL)


def aggregate_count_requests(parcels: DataFrame) -> DataFrame:
    """Return the total counts of the requested keys for each `shard` and `bucket`."""
    return parcels.groupBy("bucket").applyInArrow(
        _build_responses, "shard long, bucket int, counts binary"
    )


def _build_requests(
    shard: int | None, keys: np.ndarray, counts: np.ndarray, num_buckets: int
) -> pa.Table:
    bucket_ids = ((keys >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)
    starts = run_starts(bucket_ids)
    ranges = list(zip(starts, [*starts[1:], len(keys)]))
    columns = [
        [shard] * len(starts),
        bucket_ids[starts].astype(np.int32),
        [
            pack_numbers(np.diff(keys[start:end], prepend=np.uint64(0)))
            for start, end in ranges
        ],
        [pack_numbers(counts[start:end]) for start, end in ranges],
    ]
    return pa.table(columns, schema=_REQUEST_SCHEMA)


def _build_responses(parcels: pa.Table) -> pa.Table:
    keys = [np.cumsum(unpack_numbers(deltas)) for deltas in parcels["keys"]]
    offsets = group_offsets([len(request_keys) for request_keys in keys])
    key_ids = dense_ranks(np.concatenate(keys))
    totals = np.zeros(key_ids.max() + 1, np.uint64)
    np.add.at(
        totals,
        key_ids,
        np.concatenate([unpack_numbers(counts) for counts in parcels["counts"]]),
    )
    shard_rows = np.flatnonzero(parcels["shard"].is_valid().to_numpy())
    responses = [
        pack_numbers(totals[key_ids[offsets[row] : offsets[row + 1]]])
        for row in shard_rows
    ]
    return (
        parcels.select(["shard", "bucket"])
        .take(shard_rows)
        .append_column("counts", pa.array(responses, pa.binary()))
    )


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Split 64-bit integers into byte planes and compress them, dropping high-order planes that are all zero."""
    width = math.ceil(int(numbers.max(initial=0)).bit_length() / 8)
    planes = numbers.view(np.uint8).reshape(-1, 8).T[:width].copy()
    return struct.pack(_HEADER_FORMAT, len(numbers), width) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def unpack_numbers(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress the output of `pack_numbers` into unsigned 64-bit integers."""
    data = packed.as_buffer()
    count, width = struct.unpack_from(_HEADER_FORMAT, data)
    planes = pa.decompress(
        data[struct.calcsize(_HEADER_FORMAT) :], count * width, "zstd", asbytes=True
    )
    numbers = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, count)
    ):
        numbers[:, byte_index] = plane
    return numbers.view(np.uint64).ravel()
