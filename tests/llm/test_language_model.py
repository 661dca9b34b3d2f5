"""Tests for the trigram language model against a count-based reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from stockcast.llm.kernels.ngram_trie import CODE_TO_PROBABILITY, quantise
from stockcast.llm.language_model import score_blocks, tokenize, train_model
from stockcast.llm.queries import language_model_scores
from stockcast.llm.tables import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.compare import index_by_key, collect_rows


def tokens_of(text: str | None) -> list:
    """Split text into lowercase byte tokens, with None as both the start and end marker."""
    return [None, *(text or "").encode().lower().split(), None]


class ReferenceNgramModel:
    def __init__(self, texts: list, stored=lambda probability: probability) -> None:
        self.after = defaultdict(Counter)
        self.stored = stored
        for tokens in map(tokens_of, texts):
            for i in range(1, len(tokens)):
                for start in range(max(0, i - 2), i + 1):
                    self.after[tuple(tokens[start:i])][tokens[i]] += 1
        self.totals = {
            context: next_counts.total() for context, next_counts in self.after.items()
        }

    def probability(self, context: tuple, token) -> float:
        next_counts = self.after.get(context, Counter())
        total = self.totals.get(context, 0)
        if not context:
            return (next_counts[token] + 1) / (total + len(next_counts) + 1)
        lower_order_prob = self.probability(context[1:], token)
        if not total:
            return lower_order_prob
        backoff = (
            self.stored(len(next_counts) / total)
            if len(context) == 2
            else len(next_counts) / total
        )
        return (
            self.stored(max(next_counts[token] - 1, 0) / total)
            + backoff * lower_order_prob
        )

    def score(self, text: str | None, order: int = 3) -> float:
        tokens = tokens_of(text)
        contexts = [
            tuple(tokens[max(0, i - order + 1) : i]) for i in range(1, len(tokens))
        ]
        return sum(
            log10(min(1, self.probability(*ngram)))
            for ngram in zip(contexts, tokens[1:])
        )


def as_stored(probability: float) -> float:
    return CODE_TO_PROBABILITY[quantise(np.array(probability))]


def walk(seed: int) -> str:
    """Generate text from a second-order Markov chain with one very frequent bigram."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(rng.randrange(80)):
        word_ids += (
            [0, 1]
            if rng.random() < 0.2
            else [(3 * word_ids[-2] + word_ids[-1] + rng.choice([1, 1, 2, 30])) % 41]
        )
    return " ".join(rng.choice(["w{}", "W{}"]).format(word_id) for word_id in word_ids)


TRAINING_TEXTS = [*map(walk, range(150)), *EDGE_CASE_TEXTS, "É É É"]


def test_reference_probabilities_sum_to_one():
    model = ReferenceNgramModel(TRAINING_TEXTS)
    for context in [(None,), (b"w0", b"w1"), (b"unseen", b"w5"), (b"w1", b"unseen")]:
        assert sum(
            model.probability(context, token) for token in [*model.after[()], b"unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("shard_tokens", [300, 1_000_000])
def test_scores_match_reference_regardless_of_shard_size(spark, shard_tokens):
    model = train_model(
        tokenize(documents(spark, TRAINING_TEXTS), block_bytes=2000), shard_tokens
    )
    texts = [
        *map(walk, range(500, 520)),
        "w0 w1 unseen w0 w1 w7 é",
        *TRAINING_TEXTS[-30:],
    ]
    rows = index_by_key(
        collect_rows(
            score_blocks(tokenize(documents(spark, texts)), model, task_tokens=50)
        ),
        "doc_id",
    )
    exact_model = ReferenceNgramModel(TRAINING_TEXTS)
    quantised_model = ReferenceNgramModel(TRAINING_TEXTS, as_stored)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id]["base_score"] == pytest.approx(
            exact_model.score(text, order=1)
        )
        assert rows[doc_id]["score"] == pytest.approx(quantised_model.score(text))
        assert rows[doc_id]["score"] == pytest.approx(exact_model.score(text), rel=0.02)
    held_out_rows = [rows[doc_id] for doc_id in range(20)]
    assert sum(row["score"] for row in held_out_rows) > 0.7 * sum(
        row["base_score"] for row in held_out_rows
    )


def test_small_model_scores_larger_corpus_without_end_token_collisions(spark):
    training_texts = ["END end End w0", "w0 w1 END", "w0 w1"]
    texts = [*map(walk, range(30)), "END", "end END w0 w1", None]
    model = train_model(tokenize(documents(spark, training_texts)), shard_tokens=4)
    rows = index_by_key(
        collect_rows(
            score_blocks(tokenize(documents(spark, texts), block_bytes=500), model)
        ),
        "doc_id",
    )
    reference_model = ReferenceNgramModel(training_texts, as_stored)
    assert [rows[doc_id]["score"] for doc_id in range(len(texts))] == pytest.approx(
        list(map(reference_model.score, texts))
    )


def test_empty_training_set_scores_all_tokens_as_unknown_with_probability_one(spark):
    blocks = tokenize(documents(spark, [(None, "a b"), (None, "a b")]), training=False)
    expected_row = {
        "doc_id": None,
        "n_tokens": 3,
        "n_known": 0,
        "base_score": 0.0,
        "score": 0.0,
    }
    assert collect_rows(score_blocks(blocks, train_model(blocks))) == [
        expected_row,
        expected_row,
    ]


def test_report_matches_reference_model(spark, small_corpus):
    texts = dict(
        read_corpus_table(spark, small_corpus, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceNgramModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
        as_stored,
    )
    assert index_by_key(
        collect_rows(language_model_scores(spark, small_corpus)), "doc_id"
    ) == {
        doc_id: {
            "doc_id": doc_id,
            "held_out": doc_id in held_out_ids,
            "n_tokens": len(tokens_of(text)) - 1,
            "n_known": sum(token in model.after[()] for token in tokens_of(text)[1:]),
            "train_tokens": model.totals[()],
            "base_score": pytest.approx(model.score(text, order=1), rel=1e-12),
            "score": pytest.approx(model.score(text)),
        }
        for doc_id, text in texts.items()
    }
