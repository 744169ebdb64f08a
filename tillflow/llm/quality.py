"""A k-nearest-neighbours document quality classifier based on latent semantic analysis.

A bounded sample of labelled documents is converted to weighted term vectors and reduced to a few dense dimensions
by truncated SVD (Deerwester et al., 1990). These training examples are broadcast. Each task multiplies blocks of
its document vectors by all the examples, so the neighbour search is exact and the corpus is never shuffled.

Features capture both content and style: words, bytes, character-class trigrams, and the distances between repeated
words and phrases. Scores depend only on the text.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from tillflow.llm.batches import (
    Ragged,
    hash_shingles,
    iter_slice_bounds,
    split_batches,
    encode_utf8,
    hash_words,
)
from tillflow.llm.documents import text_or_empty

WORD_TERMS = 512
DISTANCE_TERMS = 16
PHRASE_WORDS = 3
# Seven ASCII character classes. All other bytes fall into an eighth class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r\v\f",
    ".,;:'\"()-",
    "!#$%&*+/<=>?@[\\]^_`{|}~",
)
# Term counts for words, bytes, character-class trigrams and repeat distances. Families are weighted equally.
TERM_FAMILIES = (WORD_TERMS, 256, 8**3, 2 * DISTANCE_TERMS)
TERMS = sum(TERM_FAMILIES)

BLOCK_ROWS = 256
# Cosine similarities within this tolerance are ties, so rounding errors never affect neighbour selection.
EPSILON = 1e-9

_CLASS_OF_BYTE = np.array(
    [
        next((n for n, chars in enumerate(CHARACTER_CLASSES) if chr(byte) in chars), 7)
        for byte in range(256)
    ],
    np.uint16,
)


class QualityModel(NamedTuple):
    """A fitted k-NN model. Its size is determined by ``max_examples`` and ``dimensions``: about 5 MB by default."""

    term_weights: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        vectors = _normalize_rows(
            _apply_term_weights(count_terms(texts), self.term_weights) @ self.basis
        )
        blocks = (
            vectors[start : start + BLOCK_ROWS]
            for start in range(0, len(vectors), BLOCK_ROWS)
        )
        return np.concatenate([self._votes(block) for block in blocks])

    def _votes(self, vectors: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - EPSILON, EPSILON
        )
        rows, neighbour_indices = np.nonzero(similarities >= min_similarity)
        weights = similarities[rows, neighbour_indices] ** self.sharpness
        positive_weight, total_weight = (
            np.bincount(rows, w, len(vectors))
            for w in (weights * self.labels[neighbour_indices], weights)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(vectors), self.labels.mean()),
            where=total_weight > 0,
        ).round(9)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    num_neighbours: int = 15,
    weight_exponent: float = 16.0,
) -> QualityModel:
    """Fit the model on documents that ``labels`` (doc_id, label) marks as good (1) or bad (0).

    At most ``max_examples`` documents are sampled by id hash, which bounds the data collected and broadcast. Scoring
    uses the ``num_neighbours`` nearest examples, weighted by cosine similarity raised to ``weight_exponent``.

    Labels that are null, are neither 0 nor 1, or match no document are ignored. Multiple labels for an id are
    averaged. If several texts share an id, the first in byte order is used.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = texts.groupBy("doc_id", "label").agg(
        F.min(text_or_empty()).alias("text")
    )
    features = examples.mapInArrow(
        _vectorize_examples, "doc_id long, label double, counts array<float>"
    ).toArrow()
    order = features["doc_id"].to_numpy().argsort()

    def iter_count_blocks() -> Iterator[np.ndarray]:
        rows = [
            row
            for chunk in features["counts"].chunks
            for row in chunk.flatten().to_numpy().reshape(-1, TERMS)
        ]
        for block in np.array_split(order, 1 + len(order) // BLOCK_ROWS):
            yield np.array([rows[index] for index in block]).reshape(-1, TERMS)

    doc_frequencies = sum(
        np.count_nonzero(counts, axis=0) for counts in iter_count_blocks()
    )
    term_weights = 1 + np.log((1 + len(order)) / (1 + doc_frequencies))
    gram_matrix = sum(
        (tfidf := _apply_term_weights(counts, term_weights)).T @ tfidf
        for counts in iter_count_blocks()
    )
    basis = np.linalg.eigh(gram_matrix)[1][:, -dimensions:].copy()
    vectors = np.vstack(
        [
            _normalize_rows(_apply_term_weights(counts, term_weights) @ basis)
            for counts in iter_count_blocks()
        ]
    )
    return QualityModel(
        term_weights,
        basis,
        vectors,
        features["label"].to_numpy()[order],
        num_neighbours,
        weight_exponent,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` in [0, 1]: the weighted fraction of positive labels among the full text's nearest neighbours.

    All examples tied with the k-th neighbour are included. Null text is treated as empty. A text with no similar
    example gets the mean training label, or 0.5 if the model has no examples. Rows are scored independently,
    including duplicates. An existing ``score`` is replaced, other columns pass through, and empty input stays empty.
    """
    return documents.withColumn(
        "score", _build_score_column(documents.sparkSession, model)
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, with all columns unchanged."""
    return documents.filter(
        _build_score_column(documents.sparkSession, model) >= threshold
    )


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix: one row per text, with the TERM_FAMILIES concatenated as columns."""
    encoded = encode_utf8(texts, ending=b"\n\n")
    words = hash_words(encoded)
    # Two newlines precede every text, including the first, so no trigram depends on the previous text.
    char_classes = _CLASS_OF_BYTE[np.concatenate((encoded.values[-2:], encoded.values))]
    trigrams = char_classes[:-2] << 6 | char_classes[1:-1] << 3 | char_classes[2:]
    families = (
        (Ragged((words.values % WORD_TERMS).view(np.int64), words.offsets), WORD_TERMS),
        (encoded, 256),
        (Ragged(trigrams, encoded.offsets), 8**3),
        (_compute_repeat_distances(words), DISTANCE_TERMS),
        (_compute_repeat_distances(hash_shingles(words, PHRASE_WORDS)), DISTANCE_TERMS),
    )
    return np.hstack(
        [
            [np.bincount(doc_terms, minlength=size) for doc_terms in terms.parts()]
            for terms, size in families
        ]
    )


def _compute_repeat_distances(hashes: Ragged) -> Ragged:
    """Return the bit length of each hash's distance to its previous occurrence in the same text, or 0 if none."""
    sorted_keys = np.sort(
        hashes.values << 32 | np.arange(len(hashes.values), dtype=np.uint64)
    )
    positions = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    is_repeat = (np.diff(sorted_keys >> 32) == 0) & (
        np.diff(hashes.owners()[positions]) == 0
    )
    terms = np.zeros(len(positions), np.int64)
    terms[positions[1:][is_repeat]] = np.minimum(
        np.frexp(np.diff(positions)[is_repeat])[1], DISTANCE_TERMS - 1
    )
    return Ragged(terms, hashes.offsets)


def _vectorize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        counts = pa.array(list(count_terms(batch["text"]).astype(np.float32)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                "counts": counts,
            }
        )


def _apply_term_weights(counts: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    tfidf = np.sqrt(counts, dtype=np.float64)
    tfidf *= term_weights
    for family in np.split(tfidf, np.cumsum(TERM_FAMILIES[:-1]), axis=1):
        family[:] = _normalize_rows(family)
    return tfidf


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), EPSILON)


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        local_model.scores(texts[bounds])
                        for bounds in iter_slice_bounds(texts)
                    ),
                ]
            )
        )

    return quality_score(text_or_empty())
