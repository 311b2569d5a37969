"""Detect and remove training documents that overlap with a benchmark."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import coalesce_to_empty, struct_of
from pulsehouse.llm.corpus import join_document_results, unpack_rows
from pulsehouse.llm.phrase_index import PhraseIndex
from pulsehouse.llm.scratch import ScratchDirectory, stored
from pulsehouse.operators.joins import lookup_join


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if exact matches of benchmark n-grams cover at least `min_percent` of its words.

    Proximity matches with up to `slop` inserted words are reported but do not count towards the threshold.
    """

    window_words: int = 13
    min_percent: int = 5
    slop: int = 2


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Measure how much of each indexed row is covered by `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (words covered by exact matches), `item_ids` (items matched exactly),
    `contaminated`, `n_near` (words covered by exact or proximity matches), `matches` (all matches, sorted by word
    position) and the `document` key.

    Null texts and texts without words never match, on either side. Rows with the same `item_id` form one item, but
    n-grams never span rows. An item with a null id counts towards coverage but is omitted from `item_ids`.
    """
    hits = index.search(benchmark, rule.window_words, rule.slop).groupBy("document")
    hits = hits.agg(
        F.sort_array(
            F.collect_list(F.struct("start", "end", "item_id", "exact"))
        ).alias("matches")
    )
    docs = lookup_join(index.documents, hits, ["document"]).withColumn(
        "matches", coalesce_to_empty(F.col("matches"))
    )
    exact_matches = F.filter("matches", lambda match: match.exact)
    n_hit = F.col("n_hit")
    return docs.withColumn("n_hit", _count_covered_words(exact_matches)).select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.sort_array(F.array_distinct(F.array_compact(exact_matches.item_id))).alias(
            "item_ids"
        ),
        ((n_hit > 0) & (100 * n_hit >= rule.min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        _count_covered_words(F.col("matches")).alias("n_near"),
        "matches",
        "document",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Build a temporary index of `docs` and run `measure_contamination` on it."""
    with ScratchDirectory(docs.sparkSession) as scratch:
        return stored(
            measure_contamination(
                PhraseIndex.build(docs, scratch.new_path()), benchmark, rule
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated rows of `docs`, unchanged."""
    contaminated = stored(
        find_contamination(docs, benchmark, rule)
        .where("contaminated")
        .select("document")
        .distinct()
    )
    return unpack_rows(join_document_results(docs, contaminated, "left_anti"))


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the match spans, which must be sorted by start position."""

    def merge_span(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc.reach, match.end)
        return struct_of(
            words=acc.words + max_end - F.greatest(acc.reach, match.start),
            reach=max_end,
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(matches, struct_of(words=zero, reach=zero), merge_span).words
