"""Streaming sinks that write to partitioned tables.

Payloads can arrive weeks late and must never be dropped, so a watermark cannot bound the state store. The
jobs keep their state in partitioned tables instead, and each micro-batch rewrites only the affected weeks.
Every merge is idempotent, which turns `foreachBatch`'s at-least-once delivery into exactly-once results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulsehouse.session import materialize
from pulsehouse.sources.tables import PartitionValue, Table


def start_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `process_batch`, resuming from `checkpoint_dir`.

    The query triggers every `interval`, such as "5 minutes". Without one, it processes all available data and stops.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def merge_into(
    table: Table, updates_df: DataFrame, combine: Callable[[DataFrame], DataFrame]
) -> set[PartitionValue]:
    """Upsert `updates_df` into `table` and return the affected partitions.

    `combine` reduces rows to one per key. It must accept its own output and be insensitive to row order and duplicates.
    """
    reduced_df = materialize(combine(updates_df))
    affected_partitions = table.partitions_of(reduced_df)
    table.replace_partitions(
        combine(table.read_partitions(affected_partitions).unionByName(reduced_df))
    )
    return affected_partitions
