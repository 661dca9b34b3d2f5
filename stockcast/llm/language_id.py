"""Language identification using unigram models over a fixed vocabulary of subword pieces (Kudo, 2018).

Each language has its own piece probabilities. A text's likelihood is summed over all segmentations
with the forward algorithm. The vocabulary comes from a public tokenizer and is never trained.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.common.documents import with_struct_fields, words
from stockcast.llm.common.staging import save
from stockcast.llm.kernels import arrays, lattice, texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_LETTER = r"\pL"
# Interpolation weights for the per-language, cross-language mean and uniform piece distributions.
_OWN, _POOLED, _EQUAL = 0.95, 0.04, 0.01
# Log-likelihood tolerance per text, so that a short text is not rejected because of one unusual word.
_FIT_TOLERANCE = 20.0


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models. ``probabilities`` is (pieces, languages), which bounds the data sent to tasks.

    A word's gain is its log-likelihood in a language minus its log-likelihood under uniform piece probabilities.
    ``usual_gains`` holds each language's baseline gain per byte on its training words.
    """

    languages: list[str]
    log_priors: np.ndarray
    trie: lattice.PieceTrie
    probabilities: np.ndarray
    usual_gains: np.ndarray


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read pieces from a base64 rank file, defaulting to ``DEFAULT_VOCABULARY`` under ``TOKENIZER_DIR``."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    )
    return [
        base64.b64decode(line.split()[0])
        for line in file.read_bytes().splitlines()
        if line
    ]


def train_language_models(
    docs: DataFrame,
    pieces: list[bytes],
    docs_per_language: int = 2_000,
    n_iterations: int = 3,
) -> LanguageModels:
    """Fit piece probabilities to ``text`` and ``lang`` with ``n_iterations`` of expectation maximization (EM).

    Languages with more than ``docs_per_language`` texts are downsampled to about that many by text hash.
    Texts are deduplicated per language, and rows with a null text or language are dropped. All single bytes
    are added as pieces so that any text can be segmented. Pieces of ASCII digits and punctuation get the same
    probability in all languages so that markup does not affect the prediction.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text"
    )
    doc_counts = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    doc_counts = dict(doc_counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    pieces = [
        piece
        for piece in dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        if piece
    ]
    uniform = np.full((len(pieces), len(doc_counts)), 1 / len(pieces))
    trie = lattice.PieceTrie.build(pieces)
    models = LanguageModels(
        list(doc_counts),
        np.log(list(doc_counts.values())),
        trie,
        uniform,
        np.zeros(len(doc_counts)),
    )
    if not doc_counts:
        return models

    lang_idx = (F.array_position(F.lit(models.languages), F.col("lang")) - 1).cast(
        "int"
    )
    is_sampled = (
        F.pmod(F.xxhash64("text"), F.get(F.lit(list(doc_counts.values())), lang_idx))
        < docs_per_language
    )
    sample = (
        labelled.filter(is_sampled)
        .select(lang_idx.alias("language"), "text")
        .distinct()
    )
    occurrences = sample.select("language", F.explode(words("text")).alias("word"))
    word_counts = save(occurrences.groupBy("language", "word").count())
    is_neutral = np.array(
        [not re.search(rb"[A-Za-z\x80-\xff]", piece) for piece in pieces]
    )
    for _ in range(n_iterations):
        models = _reestimate(models, word_counts, is_neutral)
    return replace(models, usual_gains=_baseline_gains(models, word_counts))


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, replacing existing columns with those names.

    Predictions use only the full lowercased ``text``. If it is null or has no letters, or if ``models`` has no
    languages, the result is ``und`` with score 0. Ties are broken by language sort order.
    """
    return with_struct_fields(docs, _prediction_column(models))


def filter_by_language_score(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.5,
    min_fit: float = 0.4,
) -> DataFrame:
    """Keep rows whose ``identify_languages`` score exceeds ``min_score`` and that fit the predicted language.

    The score only compares the trained languages, so gibberish and unseen languages can score highly. A text
    fits if its words containing letters reach ``min_fit`` times the language's baseline gain per byte, within
    a fixed tolerance. Rows are returned unchanged.

    If ``models`` has no languages, texts cannot be scored and every text containing a letter is kept.
    """
    if not models.languages:
        return docs.filter(F.col("text").rlike(_LETTER))

    @F.arrow_udf("boolean")
    def is_identified(text: pa.Array) -> pa.Array:
        slices = texts.iter_batch_slices(text, 2**22)
        return pa.concat_arrays(
            [
                _is_identified(text[chunk], models, min_score, min_fit)
                for chunk in slices
            ]
        )

    return docs.filter(is_identified("text"))


def _reestimate(
    models: LanguageModels, word_counts: DataFrame, is_neutral: np.ndarray
) -> LanguageModels:
    expected_counts = word_counts.mapInArrow(
        partial(_expected_piece_counts, models=models),
        "language int, piece int, uses double",
    )
    totals = expected_counts.groupBy("piece", "language").sum("uses").toArrow()
    piece_idx, lang_idx, expected_counts = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros_like(models.probabilities)
    counts[piece_idx, lang_idx] = expected_counts
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    smoothed = (
        _OWN * probs + _POOLED * probs.mean(axis=1, keepdims=True) + _EQUAL / len(probs)
    )
    smoothed[is_neutral] = smoothed[is_neutral].mean(axis=1, keepdims=True)
    smoothed[~is_neutral] *= (1 - smoothed[is_neutral].sum(axis=0)) / smoothed[
        ~is_neutral
    ].sum(axis=0)
    return replace(models, probabilities=smoothed)


def _expected_piece_counts(
    batches: Iterator[pa.RecordBatch], models: LanguageModels
) -> Iterator[pa.RecordBatch]:
    expected = np.zeros_like(models.probabilities.T)
    for batch in batches:
        for lang_idx in pc.unique(batch["language"]).to_pylist():
            lang_batch = batch.filter(pc.equal(batch["language"], lang_idx))
            tokens = pc.utf8_lower(lang_batch["word"])
            counts = lang_batch["count"].to_numpy()
            expected[lang_idx] += lattice.expected_counts(
                tokens, counts, models.trie, models.probabilities[:, lang_idx]
            )
    lang_idx, piece_idx = (index.astype(np.int32) for index in np.nonzero(expected))
    yield pa.record_batch(
        {
            "language": lang_idx,
            "piece": piece_idx,
            "uses": expected[lang_idx, piece_idx],
        }
    )


def _baseline_gains(models: LanguageModels, word_counts: DataFrame) -> np.ndarray:
    totals = word_counts.mapInArrow(
        partial(_gain_totals, models=models), "language long, gain double, size double"
    )
    baselines = dict(
        totals.groupBy("language")
        .agg(F.expr("sum(gain) / greatest(sum(size), 1)"))
        .collect()
    )
    return np.array(
        [baselines.get(lang_idx, 0.0) for lang_idx in range(len(models.languages))]
    )


def _gain_totals(
    batches: Iterator[pa.RecordBatch], models: LanguageModels
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_idx, counts = batch["language"].to_numpy(), batch["count"].to_numpy()
        _, gains, sizes = _score_words(pc.utf8_lower(batch["word"]), models)
        gain, size = (
            np.bincount(lang_idx, counts * values)
            for values in (gains[np.arange(len(batch)), lang_idx], sizes)
        )
        yield pa.record_batch(
            {"language": np.arange(len(gain)), "gain": gain, "size": size}
        )


def _score_words(
    tokens: pa.Array, models: LanguageModels
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's per-language log-likelihood and gain, and its size in bytes.

    Gain and size are 0 for words without letters.
    """
    uniform = np.full(len(models.probabilities), 1 / len(models.probabilities))
    scores = lattice.log_likelihoods(
        tokens, models.trie, np.column_stack([models.probabilities, uniform])
    )
    has_letter = np.asarray(
        pc.match_substring_regex(tokens.cast(pa.string(), safe=False), _LETTER)
    )
    gains = (scores[:, :-1] - scores[:, -1:]) * has_letter[:, None]
    return scores[:, :-1], gains, (pc.binary_length(tokens).to_numpy() + 1) * has_letter


def _is_identified(
    text: pa.Array, models: LanguageModels, min_score: float, min_fit: float
) -> pa.Array:
    unique_words, text_idx, word_idx = _distinct_words(text)
    word_scores, gains, sizes = _score_words(unique_words, models)
    lang_idx, posterior = _best_language(
        word_scores, text_idx, word_idx, len(text), models
    )
    gain, size = (
        np.bincount(text_idx, values, len(text))
        for values in (gains[word_idx, lang_idx[text_idx]], sizes[word_idx])
    )
    fits_language = (
        gain + _FIT_TOLERANCE >= min_fit * models.usual_gains[lang_idx] * size
    )
    return pa.array((np.where(size > 0, posterior, 0.0) > min_score) & fits_language)


def _prediction_column(models: LanguageModels) -> Column:
    if not models.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict(text: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict(text[chunk], models)
                for chunk in texts.iter_batch_slices(text, 2**22)
            ]
        )

    return predict("text")


def _predict(text: pa.Array, models: LanguageModels) -> pa.StructArray:
    unique_words, text_idx, word_idx = _distinct_words(text)
    word_scores = lattice.log_likelihoods(
        unique_words, models.trie, models.probabilities
    )
    lang_idx, posterior = _best_language(
        word_scores, text_idx, word_idx, len(text), models
    )
    has_letter = pc.match_substring_regex(text, _LETTER).fill_null(False)
    labels = pa.array(models.languages).take(lang_idx)
    columns = [
        pc.if_else(has_letter, labels, UNDETERMINED),
        pc.if_else(has_letter, posterior, 0.0),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _distinct_words(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words and the text index and word index of each occurrence.

    Words are independent, so each distinct word only needs to be scored once.
    """
    tokenized = texts.split_words(pc.utf8_lower(text))
    encoded = tokenized.values().dictionary_encode()
    return (
        encoded.dictionary,
        arrays.segment_ids(tokenized.counts),
        encoded.indices.to_numpy(),
    )


def _best_language(
    word_scores: np.ndarray,
    text_idx: np.ndarray,
    word_idx: np.ndarray,
    n_texts: int,
    models: LanguageModels,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and posterior probability of each text's most likely language."""
    scores = models.log_priors + np.column_stack(
        [np.bincount(text_idx, column[word_idx], n_texts) for column in word_scores.T]
    )
    return scores.argmax(axis=1), 1 / np.exp(
        scores - scores.max(axis=1, keepdims=True)
    ).sum(axis=1)
