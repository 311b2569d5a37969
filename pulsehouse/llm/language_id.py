"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsehouse.llm.corpus import unpack_rows
from pulsehouse.llm.tokens import group_offsets, split_batches

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20

# Small chunks keep the working arrays of each pass in the CPU cache.
_CHUNK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterNgrams:
    """Character n-grams of lowercased text, with each run of non-letters collapsed into one boundary marker."""

    longest: int = 4
    bucket_bits: int = 18

    def hashed(
        self, texts: pa.Array, is_letter: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's character offsets and, for each n, the hash bucket of the n-gram ending at each character.

        N-grams are padded with boundary markers instead of extending into the previous word. A text without letters
        has no n-grams.
        """
        lowercased = [f"{text or ''} ".lower() for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "".join(lowercased).encode("utf-32-le"), dtype=np.uint32
        )
        letter_mask = is_letter[code_points]
        positions = np.flatnonzero(
            letter_mask | np.concatenate([[False], letter_mask[:-1]])
        )
        offsets = np.searchsorted(
            positions, group_offsets([len(text) for text in lowercased])
        )
        characters = (code_points * letter_mask)[positions]
        in_word = characters != 0
        buckets = []
        prefix_hashes = np.zeros_like(characters)
        for length in range(1, self.longest + 1):
            hashes = (
                prefix_hashes + characters + np.uint32(length << 24)
            ) * _HASH_MULTIPLIER
            buckets.append((hashes >> np.uint32(32 - self.bucket_bits)).astype(np.intp))
            prefix_hashes = np.roll((hashes ^ (hashes >> np.uint32(15))) * in_word, 1)
        return offsets, buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. `log_likelihoods` has one row per language and one column per n-gram bucket."""

    grams: CharacterNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the n-gram counts of all rows with a non-null `text` and `lang`.

    The model size depends on the number of languages, not on the corpus size, and is validated before counting.
    """
    labelled_df = labelled_df.select("text", "lang").dropna()
    num_buckets = 1 << ngrams.bucket_bits
    max_languages = MAX_MODEL_BYTES // (4 * num_buckets)
    docs_per_language = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages do not fit a model of 2^{ngrams.bucket_bits} buckets"
        )
    languages = tuple(docs_per_language)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter, totals = _build_letter_table(), {}
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                bucket_counts = totals.setdefault(
                    languages.index(language), np.zeros(num_buckets, np.int64)
                )
                for chunk in split_batches(
                    [batch.filter(pc.equal(batch["lang"], language))], _CHUNK_BYTES
                ):
                    for buckets in ngrams.hashed(chunk["text"], is_letter)[1]:
                        np.add.at(bucket_counts, buckets, 1)
        for language_index, bucket_counts in totals.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": language_index * num_buckets + nonzero,
                    "count": bucket_counts[nonzero],
                }
            )

    cells = (
        labelled_df.mapInArrow(count_ngrams, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    cells = cells.toArrow()
    counts = np.zeros((len(languages), num_buckets), np.float32)
    counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    doc_counts = np.array(list(docs_per_language.values()), dtype=float)
    return LanguageModel(
        ngrams,
        languages,
        np.log(doc_counts / doc_counts.sum()),
        _compute_log_likelihoods(counts, smoothing),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score` to every row, without a shuffle.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model has no
    languages. Ties are broken by the sort order of the language names. N-grams of different lengths cover the
    same characters, so the score averages their log-likelihoods instead of summing them.
    """
    return unpack_rows(
        _predict(docs, model), lang_pred=F.col("lang_pred"), score=F.col("score")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose predicted language scores at least `min_score`, unchanged.

    A model with no languages cannot score texts, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return unpack_rows(
        _predict(docs, model).where(
            (F.col("score") > 0) & (F.col("score") >= min_score)
        )
    )


def _predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    likelihoods_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    ngrams, log_priors = model.grams, model.log_priors
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_letter = _build_letter_table()
        for batch in batches:
            for chunk in split_batches(
                [batch.append_column("text", batch["row"].field("text"))], _CHUNK_BYTES
            ):
                offsets, buckets = ngrams.hashed(chunk["text"], is_letter)
                label_ids = np.full(len(chunk), len(log_priors))
                scores = np.zeros(len(chunk))
                has_letters = np.diff(offsets) > 0
                if len(log_priors) and has_letters.any():
                    char_scores = (
                        sum(row[bucket_ids] for bucket_ids in buckets)
                        for row in likelihoods_bc.value
                    )
                    sums = [
                        np.add.reduceat(values, offsets[:-1][has_letters], dtype=float)
                        for values in char_scores
                    ]
                    log_joint = np.column_stack(sums) + log_priors
                    odds = np.exp(
                        (log_joint - log_joint.max(axis=1, keepdims=True))
                        / ngrams.longest
                    )
                    label_ids[has_letters], scores[has_letters] = log_joint.argmax(
                        axis=1
                    ), 1 / odds.sum(axis=1)
                yield pa.record_batch(
                    {
                        "row": chunk["row"],
                        "lang_pred": labels.take(label_ids),
                        "score": scores,
                    }
                )

    packed_df = docs.select(F.struct("*").alias("row"))
    schema = (
        StructType(list(packed_df.schema))
        .add("lang_pred", "string")
        .add("score", "double")
    )
    return packed_df.mapInArrow(predict_partition, schema)


def _compute_log_likelihoods(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Apply additive smoothing over the buckets observed in any language. Unobserved buckets do not affect scores."""
    is_observed = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True, dtype=float) + smoothing * max(
        is_observed.sum(), 1
    )
    return (np.log((counts + smoothing) / totals) * is_observed).astype(np.float32)


def _build_letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
