"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document into *segments* of a few megabytes. Each segment numbers its words consecutively
and has one posting list per term. Postings for very common words are therefore distributed as evenly as the corpus,
and phrase matching is local to a segment. Terms are 64-bit hashes of runs of digits, letters and non-ASCII
characters, with A to Z lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsehouse.llm.corpus import DOCUMENT_KEY_TYPE, document_key
from pulsehouse.llm.scratch import ScratchDirectory, stored, write_table
from pulsehouse.llm.tokens import (
    NON_PUNCTUATION_MASK,
    Words,
    to_list_array,
    group_offsets,
    split_batches,
    group_indices,
    positions_within_groups,
    run_starts,
    slices_by_weight,
)
from pulsehouse.operators.joins import lookup_join

SEGMENT_BYTES = 6 << 20
PHRASES_PER_BLOCK = 100_000

# A segment's postings and document metadata share one table, so that a single task commits both.
_ENTRY_DDL = "segment long, term long, frequency int, positions array<int>, doc_id long, text_hash long, first int"
_ENTRY_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.int64(),
        "frequency": pa.int32(),
        "positions": pa.list_(pa.int32()),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "first": pa.int32(),
    }
)
_CANDIDATE_BATCH_SIZE = 1 << 19
_TERM_STRIDE = 1 << 33


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted inverted index that can be reused across searches."""

    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index every word of every text into a new table at `path`, without a shuffle."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_id, chunk in enumerate(
                split_batches(batches, segment_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                yield from _build_segment_entries(segment_id, chunk)

        return cls(
            write_table(
                docs.select(document_key().alias("document"), "text").mapInArrow(
                    index_partition, _ENTRY_DDL
                ),
                path,
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from `path`."""
        return cls(spark.read.schema(_ENTRY_DDL).parquet(path))

    @property
    def postings(self) -> DataFrame:
        """One row per `segment` and `term`, with the term's `frequency` and ascending `positions`."""
        return self.entries.where(F.col("term").isNotNull()).select(
            "segment", "term", "frequency", "positions"
        )

    @property
    def documents(self) -> DataFrame:
        """One row per indexed row, with its `document` key, `segment`, `first` word position and `n_words`."""
        key = F.struct("doc_id", "text_hash").alias("document")
        n_words = F.col("frequency").cast("long")
        return self.entries.where(F.col("term").isNull()).select(
            key, "segment", "first", n_words.alias("n_words")
        )

    def search(
        self,
        items: DataFrame,
        window_words: int,
        slop: int = 0,
        block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Search for word windows of `items` (`item_id`, `text`), returning `document`, `item_id`, `start`, `end`, `exact`.

        A window is `window_words` consecutive words, or the whole item if it is shorter. An exact match contains the
        words consecutively; a proximity match contains them in order with up to `slop` other words in between. `start`
        and `end` (exclusive) are word offsets in the document. Overlapping or adjacent matches with the same item and
        match type are merged.

        Each window is routed only to the segments that contain its rarest term, in blocks of about `block` windows.
        """
        with ScratchDirectory(items.sparkSession) as scratch:
            phrases = scratch.store(_extract_phrase_windows(items, window_words))
            num_blocks = max(math.ceil(phrases.count() / block), 1)
            phrases = phrases.withColumn(
                "block", F.pmod(F.xxhash64("item_id"), num_blocks)
            )
            phrase_terms = phrases.select(
                "phrase",
                "item_id",
                "block",
                F.posexplode("terms").alias("offset", "term"),
            )
            query_terms = scratch.store(
                phrase_terms.groupBy("term").agg(F.collect_set("block").alias("blocks"))
            )
            query_postings = self.postings.join(query_terms, "term")
            term_frequencies = query_postings.groupBy("term").agg(
                F.sum("frequency").alias("frequency")
            )
            plan_step = F.struct(
                F.zeroifnull("frequency").alias("frequency"), "offset", "term"
            )
            query_plans = lookup_join(phrase_terms, term_frequencies, ["term"]).groupBy(
                "phrase", "item_id", "block"
            )
            query_plans = query_plans.agg(
                F.sort_array(F.collect_list(plan_step)).alias("steps")
            )
            query_plans = query_plans.select(
                "item_id",
                "block",
                F.col("steps.term").alias("terms"),
                F.col("steps.offset"),
            )
            segment_queries = self.postings.join(
                scratch.store(query_plans), F.col("term") == F.col("terms")[0]
            )
            segment_queries = segment_queries.select(
                F.col("segment").alias("segment"), "block", "item_id", "terms", "offset"
            )

            doc_metadata = self.documents.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
            )
            query_postings = query_postings.select(
                "segment", "term", "positions", F.explode("blocks").alias("block")
            )
            segments = query_postings.unionByName(
                doc_metadata.where(F.col("n_words") > 0), allowMissingColumns=True
            )
            item_id_type = items.schema["item_id"].dataType.simpleString()
            schema = f"document {DOCUMENT_KEY_TYPE}, item_id {item_id_type}, start long, end long, exact boolean"
            cogrouped = segments.groupBy("segment", "block").cogroup(
                segment_queries.groupBy("segment", "block")
            )
            return stored(
                cogrouped.applyInArrow(
                    lambda segment, queries: _search_segment(segment, queries, slop),
                    schema,
                )
            )


def _build_segment_entries(
    segment_id: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = Words.of(docs["text"], NON_PUNCTUATION_MASK)
    encoded_terms = pa.array(words.hashes.view(np.int64)).dictionary_encode()
    term_indices = encoded_terms.indices.to_numpy().astype(np.int64)
    frequencies = np.bincount(term_indices)
    positions = np.sort(term_indices << 32 | np.arange(len(term_indices))).astype(
        np.int32
    )
    postings = {
        "term": encoded_terms.dictionary,
        "frequency": frequencies,
        "positions": to_list_array(positions, frequencies),
    }
    doc_ids, text_hashes = docs["document"].flatten()
    doc_metadata = {
        "doc_id": doc_ids,
        "text_hash": text_hashes,
        "first": words.bounds[:-1],
        "frequency": words.counts,
    }
    for columns in postings, doc_metadata:
        num_rows = len(columns["frequency"])
        columns["segment"] = np.full(num_rows, segment_id)
        arrays = [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _ENTRY_SCHEMA
        ]
        yield pa.record_batch(arrays, schema=_ENTRY_SCHEMA)


def _extract_phrase_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct word windows of each item as `terms`, with a generated id (`phrase`)."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, 1 << 18):
            words = Words.of(chunk["text"], NON_PUNCTUATION_MASK)
            window_starts, _ = words.windows(window_words, keep_short=True)
            lengths = np.minimum(
                words.counts[words.owners[window_starts]], window_words
            )
            terms = words.hashes.view(np.int64)[
                np.repeat(window_starts, lengths) + positions_within_groups(lengths)
            ]
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(words.owners[window_starts]),
                    "terms": to_list_array(terms, lengths),
                }
            )

    schema = (
        f"item_id {items.schema['item_id'].dataType.simpleString()}, terms array<long>"
    )
    windows = items.select("item_id", "text").mapInArrow(extract_windows, schema)
    return windows.distinct().withColumn("phrase", F.monotonically_increasing_id())


class _PostingLists:
    """Posting lists from one segment, packed into a single sorted array for vectorized binary search across terms."""

    def __init__(self, postings: pa.Table) -> None:
        postings = postings.sort_by("term")
        positions = postings["positions"].combine_chunks()
        self.terms = postings["term"].to_numpy()
        self.lengths = positions.value_lengths().to_numpy()
        self.firsts = group_offsets(self.lengths)[:-1]
        self.cells = np.append(
            group_indices(self.lengths) * _TERM_STRIDE + positions.flatten().to_numpy(),
            1 << 62,
        )

    def numbers_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the index of each term's posting list, or -1 if the term is missing."""
        list_ids = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        return np.where(self.terms[list_ids] == terms, list_ids, -1)

    def positions_in(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of the given posting lists."""
        lengths = self.lengths[list_ids]
        return (
            self.cells[
                np.repeat(self.firsts[list_ids], lengths)
                + positions_within_groups(lengths)
            ]
            % _TERM_STRIDE
        )

    def at_or_after(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one, or a value far past the segment's end if none."""
        return (
            self.cells[np.searchsorted(self.cells, list_ids * _TERM_STRIDE + positions)]
            - list_ids * _TERM_STRIDE
        )


def _search_segment(segment: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    doc_metadata = segment.filter(segment["term"].is_null()).sort_by("first")
    doc_starts = doc_metadata["first"].to_numpy()
    encoded_items = (
        phrases["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    spans = np.empty((3, 0), np.int64)
    if len(phrases):
        posting_lists = _PostingLists(segment.filter(segment["term"].is_valid()))
        for phrase_idx, start, end, is_exact in _find_phrase_matches(
            posting_lists, phrases, slop
        ):
            doc_idx = np.searchsorted(doc_starts, start, "right") - 1
            merge_key = (
                encoded_items.indices.to_numpy()[phrase_idx].astype(np.int64)
                * len(doc_starts)
                + doc_idx
            ) * 2 + is_exact
            in_one_document = (
                doc_idx == np.searchsorted(doc_starts, end - 1, "right") - 1
            )
            spans = _merge_spans(
                np.hstack(
                    [spans, np.stack([merge_key, start, end])[:, in_one_document]]
                )
            )
    merge_key, start, end = spans
    item_idx, doc_idx = np.divmod(merge_key // 2, max(len(doc_starts), 1))
    return pa.table(
        {
            "document": doc_metadata["document"].take(doc_idx),
            "item_id": encoded_items.dictionary.take(item_idx),
            "start": start - doc_starts[doc_idx],
            "end": end - doc_starts[doc_idx],
            "exact": merge_key % 2 == 1,
        }
    )


def _find_phrase_matches(
    posting_lists: _PostingLists, phrases: pa.Table, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of matches as arrays of (phrase index, start, end, is_exact).

    Candidate starts are the rarest term's positions minus its offset in the phrase. Each remaining term, rarest first,
    filters the candidates to those where it occurs at its expected offset or up to `slop` words later. The few
    remaining candidates are then verified term by term in phrase order.
    """
    phrase_lengths = phrases["terms"].combine_chunks().value_lengths().to_numpy()
    phrase_bounds = group_offsets(phrase_lengths)
    lists_by_rarity = posting_lists.numbers_of(
        phrases["terms"].combine_chunks().flatten().to_numpy()
    )
    offsets = phrases["offset"].combine_chunks().flatten().to_numpy()
    lists_by_offset = lists_by_rarity[
        np.lexsort((offsets, group_indices(phrase_lengths)))
    ]
    candidate_phrases = np.flatnonzero(
        np.minimum.reduceat(lists_by_rarity, phrase_bounds[:-1]) >= 0
    )
    rarest_lists = lists_by_rarity[phrase_bounds[candidate_phrases]]
    for low, high in slices_by_weight(
        posting_lists.lengths[rarest_lists], _CANDIDATE_BATCH_SIZE
    ):
        for shift in range(slop + 1):
            phrase_idx = np.repeat(
                candidate_phrases[low:high],
                posting_lists.lengths[rarest_lists[low:high]],
            )
            start = (
                posting_lists.positions_in(rarest_lists[low:high])
                - offsets[phrase_bounds[phrase_idx]]
                - shift
            )
            for rank in range(1, phrase_lengths.max()):
                term_idx = phrase_bounds[phrase_idx] + np.minimum(
                    rank, phrase_lengths[phrase_idx] - 1
                )
                expected_position = start + offsets[term_idx]
                has_term = (
                    posting_lists.at_or_after(
                        lists_by_rarity[term_idx], expected_position
                    )
                    <= expected_position + slop
                )
                phrase_idx = phrase_idx[has_term]
                start = start[has_term]
            first_term_matches = (
                posting_lists.at_or_after(
                    lists_by_offset[phrase_bounds[phrase_idx]], start
                )
                == start
            )
            phrase_idx, start, end = (
                phrase_idx[first_term_matches],
                start[first_term_matches],
                start[first_term_matches] + 1,
            )
            for offset in range(1, phrase_lengths.max()):
                has_next = offset < phrase_lengths[phrase_idx]
                end[has_next] = (
                    posting_lists.at_or_after(
                        lists_by_offset[phrase_bounds[phrase_idx[has_next]] + offset],
                        end[has_next],
                    )
                    + 1
                )
                within_slop = (
                    end - start
                    <= np.minimum(offset + 1, phrase_lengths[phrase_idx]) + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
                end = end[within_slop]
            yield phrase_idx, start, end, end - start == phrase_lengths[phrase_idx]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans with the same key. Each column of `spans` is (merge_key, start, end)."""
    merge_key, start, end = spans[:, np.lexsort((spans[1], spans[0]))]
    key_offset = (
        group_indices(np.diff(run_starts(merge_key), append=len(merge_key)))
        * _TERM_STRIDE
    )
    prev_max_end = np.concatenate([[-1], np.maximum.accumulate(end + key_offset)])[:-1]
    new_span_idx = np.flatnonzero(start + key_offset > prev_max_end)
    return np.stack(
        [
            merge_key[new_span_idx],
            start[new_span_idx],
            np.maximum.reduceat(end, new_span_idx),
        ]
    )
