"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.llm.corpus import (
    document_key,
    deduplicate_documents,
    unpack_rows,
    word_count,
)
from pulsehouse.llm.scratch import ScratchDirectory, stored
from pulsehouse.operators.joins import lookup_join


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. Stores document keys and word counts, but no text."""

    sized: DataFrame
    """One row per input row: `document`, `size`, and its source's `source_size` and `target`."""
    schedule: DataFrame
    """One row per sampled document and epoch: `document`, `size`, `epoch`, `finish_time` and `position` (a word offset)."""

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source` for each input row."""
        sampled_words = self.schedule.groupBy("document").agg(
            F.sum("size").alias("taken")
        )
        return lookup_join(self.sized, sampled_words, ["document"]).select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "document.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` once per sample, with `epoch` and `position`. Sort by `position` for training order."""
        samples = self.schedule.groupBy("document").agg(
            F.collect_list(F.struct("epoch", "position")).alias("uses")
        )
        sampled_docs = deduplicate_documents(
            docs.select(F.struct("*").alias("row"), _document_key_with_source()).join(
                samples, "document"
            )
        )
        return unpack_rows(
            sampled_docs.select("row", F.inline("uses")),
            epoch=F.col("epoch"),
            position=F.col("position"),
        )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"unnamed": F.isnull("source"), "size": F.lit(1)})
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        ranked = _with_cumulative_words(sources, [], ["unnamed", "source"], scratch)
        weight = F.lit([float(weight) for weight in weight_cycle])[
            (F.col("before") % len(weight_cycle)).cast("int")
        ]
        return stored(ranked.select("source", weight.alias("weight")))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: float = 1,
    seed: int = 0,
) -> MixPlan:
    """Sample and order documents so that each `source` contributes words in proportion to its `weight`.

    The budget is `budget_share` times the total word count. Each target is capped at `max_epochs` times its source's
    size, and the excess is redistributed to the other sources by weight. Each source has a queue of documents that
    is reshuffled per epoch. A document's finish time is the queue's cumulative word count, including that document,
    divided by the target. The queues are merged by finish time and truncated at the budget, so every prefix of the
    mix also has the target proportions. The document at the cutoff is included if at least half of it fits. Ties
    are broken by source and shuffle order; the result does not depend on partitioning.

    Documents with no words and sources without a positive weight are never sampled. Multiple weights for a source
    are summed. Rows with the same id, text and source are deduplicated and count as one document.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        doc_sizes = stored(
            docs.select(
                _document_key_with_source(),
                F.struct("source").alias("queue"),
                word_count().alias("size"),
            )
        )
        distinct_docs = scratch.store(doc_sizes.distinct())
        weights = weights.groupBy(F.struct("source").alias("queue")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = (
            distinct_docs.groupBy("queue")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "queue", "left")
        )
        targets, budget = _compute_source_targets(
            scratch.store(sources), budget_share, max_epochs
        )

        epochs = F.explode(F.lit(list(range(max(math.ceil(max_epochs), 1)))))
        queued = distinct_docs.where(F.col("size") > 0).withColumn("epoch", epochs)
        queued = queued.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "document"))
        queued = _with_cumulative_words(
            queued, ["queue"], ["epoch", "lot", "document"], scratch
        )
        finish_time = ((F.col("before") + F.col("size")) / F.col("target")).alias(
            "finish_time"
        )
        with_finish_time = queued.join(targets.where(F.col("target") > 0), "queue")
        with_finish_time = with_finish_time.select(
            "document", "size", "epoch", "queue", finish_time
        )
        merged = _with_cumulative_words(
            scratch.store(with_finish_time),
            [],
            ["finish_time", "queue", "epoch", "document"],
            scratch,
        )
        sampled = merged.where(
            F.col("before") + F.col("size") / 2 <= budget
        ).withColumnRenamed("before", "position")
        schedule = stored(
            sampled.select("document", "size", "epoch", "finish_time", "position")
        )
    return MixPlan(doc_sizes.join(targets, "queue").drop("queue"), schedule)


def _document_key_with_source() -> Column:
    return document_key().withField("source", F.col("source")).alias("document")


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> tuple[DataFrame, float]:
    """Return each source's target word count and the sum of the targets.

    Uses water-filling: the words per unit of weight are increased until no additional source reaches its capacity.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(
        0.0
    )
    total_words, total_capacity = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum(capacity))
    ).first()
    budget = min(budget_share * total_words, total_capacity)
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return (
                stored(
                    sources.select(
                        "queue",
                        "source_size",
                        F.least(capacity, weight * words_per_weight).alias("target"),
                    )
                ),
                budget,
            )
        words_per_weight = next_words_per_weight


def _with_cumulative_words(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchDirectory,
) -> DataFrame:
    """Add `before`, the running total of `size` over preceding rows with the same `keys`, ordered by `order_by`.

    Range partitioning splits even the largest source evenly. Running totals are computed within each partition and
    then offset using one subtotal per partition and key. The partitioned rows are materialized so that task retries
    see the same partition assignment.
    """
    partitioned = scratch.store(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(F.struct(F.lit(0), *keys))
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_totals = partitioned.groupBy(*keys, "slice").agg(
        F.sum("size").alias("size")
    )
    partition_offsets = partition_totals.select(
        *keys, "slice", F.zeroifnull(F.sum("size").over(offset_window)).alias("carried")
    )
    local_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = F.col("carried") + F.zeroifnull(F.sum("size").over(local_window))
    return partitioned.join(partition_offsets, [*keys, "slice"]).select(
        *df.columns, running_total.alias("before")
    )
