"""A k-nearest neighbours (k-NN) quality classifier over latent semantic analysis (LSA) embeddings."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsehouse.llm.corpus import sample_training_rows
from pulsehouse.llm.scratch import ScratchDirectory
from pulsehouse.llm.tokens import Words, to_list_array, split_batches, combine_hashes

MAX_EXAMPLES = 50_000

_NUM_WORD_TERMS = 512
_NUM_BYTE_CLASSES = 6
_NUM_LENGTH_CLASSES = 4
_NUM_SHAPE_TERMS = _NUM_BYTE_CLASSES**2 * _NUM_LENGTH_CLASSES * 3
_NUM_TERMS = _NUM_WORD_TERMS + _NUM_SHAPE_TERMS
_PRODUCTS_PER_BLOCK = 1 << 20
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NeighbourModel:
    """Labelled examples as unit `vectors`, with the `projection` from term weights to the embedding space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @property
    def prior(self) -> float:
        """The Laplace-smoothed fraction of positive examples."""
        return (self.labels.sum() + 1) / (len(self.labels) + 2)


def train_neighbour_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> NeighbourModel:
    """Fit a truncated SVD on the TF-IDF vectors of labelled texts and store their embeddings as k-NN examples.

    `labels` has `doc_id` and a `label` of 0 or 1. Null labels are ignored and multiple labels per document are
    averaged. At most `max_examples` labelled documents are sampled by a hash of their id, which bounds the data
    collected and broadcast. If several texts share an id, the first in code point order is used.
    """
    if not 0 < max_examples <= MAX_EXAMPLES:
        raise ValueError(f"max_examples must be from 1 to {MAX_EXAMPLES}")

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            term_weights = to_list_array(
                compute_term_weights(chunk["text"]).astype(np.float32).ravel(),
                np.full(len(chunk), _NUM_TERMS),
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "label": chunk["label"],
                    "terms": term_weights,
                }
            )

    mean_labels = (
        labels.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        sampled_labels = sample_training_rows(
            mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
            ["doc_id"],
            max_examples,
        )
        examples = docs.select("doc_id", "text").join(
            F.broadcast(scratch.store(sampled_labels)), "doc_id"
        )
        examples = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        vectors = examples.mapInArrow(
            vectorise, "doc_id long, label double, terms array<float>"
        )
        sample = vectors.toArrow().sort_by("doc_id")
    term_matrix = (
        sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS)
    )
    idf = (
        np.log((1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0))) + 1
    )
    tfidf = _normalise_rows(term_matrix * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = (
        idf[:, None] * eigenvectors[:, eigenvalues > _TIE_TOLERANCE][:, -dimensions:]
    )
    return NeighbourModel(
        projection,
        _normalise_rows(term_matrix @ projection),
        sample["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame,
    model: NeighbourModel,
    num_neighbours: int = 9,
    weight_exponent: float = 8.0,
) -> DataFrame:
    """Return each row's `doc_id`, quality `score` from 0 to 1, and cosine `similarity` to its nearest example.

    Runs a brute-force search in blocks, without a shuffle. The score is the weighted mean label of the
    `num_neighbours` nearest examples, including ties, with weights of similarity raised to `weight_exponent`. A text
    with no similar example, such as a null or empty one, gets the model's prior (0.5 if there are no examples).
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.projection, model.vectors, model.labels)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = NeighbourModel(*broadcast_model.value)
        rows_per_block = max(
            _PRODUCTS_PER_BLOCK // max(len(local_model.labels), _NUM_TERMS), 1
        )
        for chunk in split_batches(batches):
            for offset in range(0, len(chunk), rows_per_block):
                block = chunk.slice(offset, rows_per_block)
                similarities = embed(block["text"], local_model) @ local_model.vectors.T
                scores = _compute_knn_scores(
                    similarities, local_model, num_neighbours, weight_exponent
                )
                max_similarity = similarities.max(axis=1, initial=0)
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "score": scores,
                        "similarity": max_similarity.round(9),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(
        score_batches, "doc_id long, score double, similarity double"
    )


def embed(texts: pa.Array, model: NeighbourModel) -> np.ndarray:
    """Embed texts as unit vectors in the model's space. Texts without words map to the zero vector."""
    return _normalise_rows(compute_term_weights(texts) @ model.projection)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's term counts.

    Each word contributes two terms: a hashed word feature that captures topic, and a word shape feature that
    captures style. The shape encodes the classes of the first and last character, the word length, and whether the
    word is new, starts a trigram seen earlier in the text, or repeats the previous word.
    """
    words = Words.of(texts, lower=False)
    byte_classes = np.frombuffer(
        words.buffer.translate(bytes(map(_classify_byte, range(256)))), np.uint8
    )
    repetition_classes = np.zeros(len(words.starts), np.int64)
    trigram_starts, trigram_hashes = words.windows(3)
    repetition_classes[
        trigram_starts[
            pd.Index(
                combine_hashes(
                    words.owners[trigram_starts].view(np.uint64), trigram_hashes
                )
            ).duplicated()
        ]
    ] = 1
    repetition_classes[1:][
        (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    ] = 2
    length_classes = np.minimum(
        (words.ends - words.starts) // 3, _NUM_LENGTH_CLASSES - 1
    )
    boundary_classes = (
        byte_classes[words.starts] * _NUM_BYTE_CLASSES + byte_classes[words.ends - 1]
    )
    shape_terms = (
        _NUM_WORD_TERMS
        + (repetition_classes * _NUM_LENGTH_CLASSES + length_classes)
        * _NUM_BYTE_CLASSES**2
        + boundary_classes
    )
    word_terms = (words.hashes % np.uint64(_NUM_WORD_TERMS)).view(np.int64)
    flat_indices = np.concatenate([word_terms, shape_terms]) + np.tile(
        words.owners * _NUM_TERMS, 2
    )
    return np.sqrt(
        np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS)
    ).reshape(-1, _NUM_TERMS)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    class_matches = (
        byte >= 0x80 or character.islower(),
        character.isupper(),
        character.isdigit(),
        character in ".,;:",
        character in "!?",
    )
    return (*class_matches, True).index(True)


def _compute_knn_scores(
    similarities: np.ndarray,
    model: NeighbourModel,
    num_neighbours: int,
    weight_exponent: float,
) -> np.ndarray:
    cutoff = np.full((len(similarities), 1), _TIE_TOLERANCE)
    if similarities.shape[1] > num_neighbours:
        cutoff = np.maximum(
            cutoff,
            np.partition(similarities, -num_neighbours, axis=1)[:, [-num_neighbours]]
            - _TIE_TOLERANCE,
        )
    row_indices, neighbour_indices = np.nonzero(similarities >= cutoff)
    weights = similarities[row_indices, neighbour_indices] ** weight_exponent
    total_weights = np.bincount(row_indices, weights, len(similarities))
    positive_weights = np.bincount(
        row_indices, weights * model.labels[neighbour_indices], len(similarities)
    )
    return np.divide(
        positive_weights,
        total_weights,
        out=np.full(len(similarities), model.prior),
        where=total_weights > 0,
    ).round(9)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-300)
