"""Quality rules with adaptive thresholds per language and source."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import coalesce_to_empty
from pulsehouse.llm import sketches
from pulsehouse.llm.corpus import join_document_results, document_key, unpack_rows
from pulsehouse.llm.scratch import stored
from pulsehouse.llm.tokens import Words, split_batches, combine_hashes, hash_ranges
from pulsehouse.operators.joins import salted_lookup_join

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_UPPERCASE_BYTES = bytes(range(ord("A"), ord("Z") + 1))


@dataclass(frozen=True)
class QualityRule:
    """An interquartile range (IQR) outlier check on the ratio of two counts among comparable documents.

    A ratio may lie outside the quartiles by `spreads` times the IQR or by `margin`, whichever is larger. The margin
    is needed because many ratios are 0 in nearly all documents.
    """

    name: str
    numerator: str
    denominator: str
    margin: float
    two_sided: bool = False
    spreads: float = 4.0


RULES = (
    QualityRule("word_length", "word_chars", "n_words", margin=2.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", margin=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", margin=0.25),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", margin=0.2),
    QualityRule("repeated_words", "n_repeat_words", "n_words", margin=0.1),
)


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the fixed baseline checks that every document must pass, and for the adaptive rules.

    A source with fewer than `min_group` documents in a language falls back to the language-wide thresholds.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    rules: Sequence[QualityRule] = RULES
    min_group: int = 50


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's `document` key, `lang`, `source` and full-text counts. All counts are 0 for null text.

    Words are split on ASCII whitespace and are case-sensitive. `word_chars` counts their code points, `n_symbols`
    counts `SYMBOLS` and `n_capitals` counts A to Z. `n_lines` counts non-blank lines, and `n_dup_lines` those that
    duplicate an earlier line. `n_repeat_words` counts words covered by an 8-gram that occurs more than once in the text.
    """

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            counts = _compute_counts(Words.of(chunk["text"], lower=False))
            yield pa.record_batch(
                [*chunk.columns[:3], *counts],
                names=[*chunk.column_names[:3], *_COUNT_COLUMNS],
            )

    keyed_docs = docs.select(document_key().alias("document"), "lang", "source", "text")
    schema = (
        keyed_docs.drop("text")
        .withColumns({name: F.lit(None).cast("long") for name in _COUNT_COLUMNS})
        .schema
    )
    return keyed_docs.mapInArrow(compute_batch_metrics, schema)


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the `compute_text_metrics` output with `doc_id`, `base_failed`, `failed_rules` (names) and `kept`.

    Thresholds are inclusive and are fitted on all documents that pass the baseline checks, including duplicate rows.
    """
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > settings.max_repeat_percent * F.col("n_words")
    base_failed = (F.col("n_words") < settings.min_words) | too_repetitive
    metrics = stored(compute_text_metrics(docs)).withColumn("base_failed", base_failed)
    thresholds = fit_thresholds(
        stored(sketch_ratios(metrics.where(~base_failed), settings.rules)), settings
    )
    rule_limits = F.sort_array(F.collect_list(F.struct("rule", "low", "high")))
    group_limits = thresholds.groupBy(_group_key()).agg(rule_limits.alias("limits"))
    df = salted_lookup_join(
        metrics.select("*", _group_key()), stored(group_limits), ["group"]
    )
    df = df.withColumn("ratios", _rule_ratios(settings.rules))
    violations = F.filter(
        "limits",
        lambda limit: ~F.col("ratios")[limit.rule].between(limit.low, limit.high),
    )
    df = df.select(
        "document.doc_id",
        *metrics.columns,
        coalesce_to_empty(violations.rule).alias("failed_rules")
    )
    return df.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Filter `docs` to the rows that pass `evaluate_quality`, leaving them unchanged."""
    return unpack_rows(
        join_document_results(
            docs,
            evaluate_quality(docs, settings)
            .where("kept")
            .select("document")
            .distinct(),
            "left_semi",
        )
    )


def sketch_ratios(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `rule`. Union the sketches of several batches to merge them."""
    ratios = metrics.select(
        "lang", "source", F.explode(_rule_ratios(rules)).alias("rule", "ratio")
    )
    return sketches.build_quantile_sketch(
        ratios, ["lang", "source", "rule"], F.col("ratio")
    )


def fit_thresholds(
    sketch: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Compute the `low` and `high` thresholds per `lang`, `source` and `rule` from a `sketch_ratios` table."""
    source_quartiles = sketches.estimate_quantiles(
        sketch, ["lang", "source", "rule"], q1=0.25, q3=0.75
    )
    lang_quartiles = sketches.estimate_quantiles(
        sketch, ["lang", "rule"], q1=0.25, q3=0.75
    )
    join_key = F.struct("lang", "rule").alias("key")
    quartiles = F.struct("q1", "q3")
    df = source_quartiles.select("*", join_key).join(
        lang_quartiles.select(join_key, quartiles.alias("wider")), "key"
    )
    effective_quartiles = F.when(
        F.col("count") >= settings.min_group, quartiles
    ).otherwise(F.col("wider"))

    def build_limits(rule: QualityRule) -> Column:
        tolerance = F.greatest(
            (effective_quartiles.q3 - effective_quartiles.q1) * rule.spreads,
            F.lit(rule.margin),
        )
        low = effective_quartiles.q1 - tolerance if rule.two_sided else F.lit(0.0)
        return F.when(
            F.col("rule") == rule.name,
            F.struct(
                low.alias("low"), (effective_quartiles.q3 + tolerance).alias("high")
            ),
        )

    df = df.withColumn("limits", F.coalesce(*map(build_limits, settings.rules)))
    return df.select("lang", "source", "rule", "limits.*")


def _group_key() -> Column:
    return F.struct("lang", "source").alias("group")


def _rule_ratios(rules: Sequence[QualityRule]) -> Column:
    ratios = [F.try_divide(rule.numerator, rule.denominator) for rule in rules]
    return F.map_from_arrays(F.lit([rule.name for rule in rules]), F.array(*ratios))


def _compute_counts(words: Words) -> list[np.ndarray]:
    """Return one array of per-text counts for each of `_COUNT_COLUMNS`."""

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=len(words.counts)).astype(
            np.int64
        )

    line_breaks = np.concatenate(
        [[-1], np.flatnonzero(np.frombuffer(words.buffer, np.uint8) == ord("\n"))]
    )
    first_word_indices = np.searchsorted(words.starts, line_breaks)
    non_blank_lines = np.flatnonzero(np.diff(first_word_indices))
    line_text_indices = words.owners[first_word_indices[non_blank_lines]]
    line_hashes = combine_hashes(
        line_text_indices.view(np.uint64),
        hash_ranges(
            words.buffer,
            line_breaks[non_blank_lines] + 1,
            line_breaks[non_blank_lines + 1],
        ),
    )

    ngram_starts, ngram_hashes = words.windows(REPEAT_WINDOW)
    repeated_starts = ngram_starts[
        pd.Index(
            combine_hashes(words.owners[ngram_starts].view(np.uint64), ngram_hashes)
        ).duplicated(keep=False)
    ]
    newly_covered = np.diff(repeated_starts, prepend=-REPEAT_WINDOW).clip(
        max=REPEAT_WINDOW
    )
    return [
        words.counts,
        count_per_text(words.owners, words.ends - words.starts)
        - words.count_bytes(_CONTINUATION_BYTES),
        words.count_bytes(SYMBOLS),
        count_per_text(line_text_indices[pd.Index(line_hashes).duplicated()]),
        count_per_text(words.owners[repeated_starts], newly_covered),
        count_per_text(line_text_indices),
        words.count_bytes(_UPPERCASE_BYTES),
    ]
