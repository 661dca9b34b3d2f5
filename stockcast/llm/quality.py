"""Score document quality by a k-nearest-neighbour vote of labelled examples in a latent semantic space.

A text's term features are its hashed words, character-class trigrams and word n-gram repetition levels.
The latent space comes from a truncated SVD of the examples' term matrix. The examples are broadcast and
each document is compared with all of them, so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.common.documents import (
    WORD_PATTERN,
    join_on_document_key,
    document_key,
)
from stockcast.llm.common.staging import broadcast_if_small, save
from stockcast.llm.kernels import arrays, texts

_WORD_BUCKETS = 512
# Byte classes: lowercase or non-ASCII, uppercase, digits, spaces and tabs, line breaks, and punctuation.
_CLASS_MEMBERS = (
    bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)]),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:?'\"()-",
)
_CLASSES = len(_CLASS_MEMBERS) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id * (byte in members)
            for class_id, members in enumerate(_CLASS_MEMBERS, 1)
        )
        for byte in range(256)
    ]
)
_PHRASE_WORDS = (1, 2, 6)
_REPEAT_LEVELS = 5
N_TERMS = _WORD_BUCKETS + _CLASSES**3 + len(_PHRASE_WORDS) * _REPEAT_LEVELS

NEUTRAL_SCORE = 0.5
_PRODUCTS_PER_BLOCK = 2**20
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """Projection from term features to the latent space, with the examples' unit embeddings and labels."""

    centre: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        return _normalize_rows((terms - self.centre) @ self.basis)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_192, dimensions: int = 48
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``, which has rows of ``(doc_id, quality)``.

    At most ``max_examples`` documents are sampled by hash, which bounds the model size. Multiple labels
    for a document are averaged. Null labels, null ids and texts without words are excluded.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    non_blank_docs = docs.select("doc_id", "text").filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    labelled = (
        non_blank_docs.select("doc_id", document_key())
        .distinct()
        .join(mean_labels, "doc_id")
        .drop("doc_id")
    )
    sampled_labels = save(
        labelled.orderBy(F.xxhash64("key"), "key").limit(max_examples)
    )

    @F.arrow_udf("array<float>")
    def term_weights_udf(text: pa.Array) -> pa.Array:
        weights = np.vstack(
            [
                term_weights(text[batch_slice])
                for batch_slice in texts.iter_batch_slices(text)
            ]
        )
        return arrays.to_list_array(
            pa.array(weights.ravel()), np.full(len(text), N_TERMS)
        )

    examples = join_on_document_key(
        non_blank_docs, broadcast_if_small(sampled_labels), "inner"
    ).distinct()
    sample = examples.select(
        F.xxhash64("doc_id", "text").alias("draw"),
        "label",
        term_weights_udf("text").alias("terms"),
    )
    sample = sample.toArrow().sort_by("draw")
    matrix = pc.list_flatten(sample["terms"]).to_numpy().reshape(-1, N_TERMS)
    # Include a pseudo-example at the origin so that centring does not zero out a sample of identical texts.
    centre = matrix.sum(axis=0, dtype=np.float64) / (len(matrix) + 1)
    centred = matrix - centre
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred)
    basis = eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
    return QualityModel(
        centre, basis, _normalize_rows(centred @ basis), sample["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add or overwrite ``score``, the mean label of the nearest neighbours weighted by cosine similarity.

    Only ``text`` is used, and it is read in full. Examples tied with the k-th neighbour are included, and
    those with non-positive similarity are excluded. A text with no words or no eligible neighbours scores 0.5.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score_udf(text: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_model.value)
        scores = [
            _score_texts(text[batch_slice], local_model, neighbours)
            for batch_slice in texts.iter_batch_slices(text)
        ]
        return pa.array(np.concatenate(scores))

    return docs.withColumn("score", score_udf("text"))


def term_weights(text: pa.Array) -> np.ndarray:
    """Return one length-normalized feature vector per text.

    Each weight is the square root of the term's relative frequency within its feature group.
    """
    words = texts.split_words(pc.utf8_lower(text))
    hashes = words.hashes()
    doc_idx = arrays.segment_ids(words.counts)

    def build_feature_group(
        doc_idx: np.ndarray,
        term_idx: np.ndarray,
        size: int,
        counts: np.ndarray | None = None,
    ) -> np.ndarray:
        term_counts = np.bincount(
            doc_idx * size + term_idx, counts, len(text) * size
        ).reshape(len(text), size)
        return np.sqrt(
            term_counts / np.maximum(term_counts.sum(axis=1, keepdims=True), 1)
        )

    feature_groups = [
        build_feature_group(
            doc_idx, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        )
    ]

    # Pad with two newlines before each text and after the last, so all texts have the same boundary context.
    data, offsets = texts.text_bytes(
        pc.binary_join_element_wise(b"\n\n", text.cast(pa.binary()), b"")
    )
    classes = _BYTE_TO_CLASS[np.append(data, data[:2])]
    class_trigrams = (classes[:-2] * _CLASSES + classes[1:-1]) * _CLASSES + classes[2:]
    feature_groups.append(
        build_feature_group(
            arrays.segment_ids(np.diff(offsets)), class_trigrams, _CLASSES**3
        )
    )

    for ngram_size in _PHRASE_WORDS:
        starts = arrays.concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - ngram_size + 1, 0)
        )
        ngram_hashes = arrays.sliding_reduce(hashes, ngram_size, arrays.chain_hash)[
            starts
        ]
        ngram_doc_idx, _, counts = texts.count_terms(doc_idx[starts], ngram_hashes)
        repeat_level = np.minimum(np.frexp(counts)[1], _REPEAT_LEVELS) - 1
        feature_groups.append(
            build_feature_group(ngram_doc_idx, repeat_level, _REPEAT_LEVELS, counts)
            / np.sqrt(len(_PHRASE_WORDS))
        )
    return (np.hstack(feature_groups) * (words.counts > 0)[:, None]).astype(np.float32)


def knn_vote(vectors: np.ndarray, model: QualityModel, neighbours: int) -> np.ndarray:
    """Compute each unit vector's weighted k-NN vote in blocks, using exact cosine similarity to all examples."""
    scores = np.full(len(vectors), NEUTRAL_SCORE)
    if not len(model.labels):
        return scores
    kth = max(0, len(model.labels) - neighbours)
    block_size = max(1, _PRODUCTS_PER_BLOCK // len(model.labels))
    for start in range(0, len(vectors), block_size):
        similarities = vectors[start : start + block_size] @ model.examples.T
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _EPSILON, _EPSILON
        )
        row_idx, example_idx = np.divmod(
            np.flatnonzero(similarities >= min_similarity[:, None]), len(model.labels)
        )
        weight = similarities[row_idx, example_idx]
        total_weight = np.bincount(row_idx, weight, len(similarities))
        weighted_label_sum = np.bincount(
            row_idx, weight * model.labels[example_idx], len(similarities)
        )
        np.divide(
            weighted_label_sum,
            total_weight,
            out=scores[start : start + block_size],
            where=total_weight > 0,
        )
    return scores


def _score_texts(text: pa.Array, model: QualityModel, neighbours: int) -> np.ndarray:
    terms = term_weights(text)
    return np.where(
        terms.any(axis=1),
        knn_vote(model.embed(terms), model, neighbours),
        NEUTRAL_SCORE,
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), _EPSILON)
