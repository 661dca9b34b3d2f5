"""Tests for source mixing: per-source targets, word budgets and the mixed corpus."""

from collections import Counter

import pytest

from stockcast.llm.mixing import apply_mix, round_robin_weights, plan_mix
from stockcast.llm.queries import source_mix
from tests.llm.support import generate_text, split_words, table
from tests.support.compare import assert_same_rows, collect_rows

SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while uncapped_weights := {
        source: weight
        for source, weight in weights.items()
        if source not in capped_targets
    }:
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if words_per_weight * uncapped_weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: words_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped
    return capped_targets


def assert_plan_matches_weights(plan_rows: list[dict]) -> None:
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in plan_rows:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
        truncated_docs[row["source"]] += row["taken"] % max(row["size"], 1) > 0
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    for row in plan_rows:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(sampled_words[source] - targets[source]) <= 0.5 + 1e-6
            and truncated_docs[source] <= 1
        )
        epochs = sampled_words[source] // max(sizes[source], 1)
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]


@pytest.fixture(scope="module")
def uneven(spark):
    doc_counts = {"big": 200, "B": 30, "é": 12, "🙂": 1, "￿": 20, "": 2, None: 9}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, f"\n {generate_text(doc_id, 1 + doc_id % 30)}\t", source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (900, None, "silent"),
        (901, " ", "big"),
        (None, "no id", "big"),
        (None, "none either", "B"),
        *rows[:40],
    ]
    return table(spark, rows + edge_case_rows, SCHEMA)


@pytest.fixture(scope="module")
def plan(uneven):
    return plan_mix(uneven, round_robin_weights(uneven, (1, 2, 3)))


def test_plan_allocates_exact_budget_per_source(uneven, plan):
    assert plan.count() == uneven.count()
    assert_plan_matches_weights(collect_rows(plan))


def test_plan_is_independent_of_partitioning(uneven, plan):
    repartitioned_df = uneven.repartition(7, "text")
    assert_same_rows(
        collect_rows(
            plan_mix(repartitioned_df, round_robin_weights(repartitioned_df, (1, 2, 3)))
        ),
        collect_rows(plan),
    )


def test_mixed_word_counts_match_plan(uneven, plan):
    planned_counts = Counter()
    actual_counts = Counter()
    original_texts = {
        (row["doc_id"], row["source"]): row["text"] for row in collect_rows(uneven)
    }
    for row in collect_rows(plan):
        planned_counts[row["doc_id"]] += row["taken"]
    for row in collect_rows(apply_mix(uneven, plan)):
        assert original_texts[row["doc_id"], row["source"]].startswith(row["text"])
        assert (
            len(split_words(row["text"])) == row["n_words"] > 0
            and 0 <= row["epoch"] < 3
        )
        actual_counts[row["doc_id"]] += row["n_words"]
    assert actual_counts == +planned_counts


def test_excludes_unweighted_sources_and_caps_upsampling_at_max_epochs(spark):
    docs_df = table(spark, [(1, "a b c", "x"), (2, "d e", "y"), (3, "f", "z")], SCHEMA)
    weights_df = table(
        spark, [("x", 1.0), ("y", 0.0), ("absent", 5.0)], "source string, weight double"
    )
    plan_df = plan_mix(docs_df, weights_df, share=10, max_epochs=2)
    assert {row["doc_id"]: row["taken"] for row in collect_rows(plan_df)} == {
        1: 6,
        2: 0,
        3: 0,
    }


def test_report_matches_source_weights(spark, small_corpus):
    assert_plan_matches_weights(collect_rows(source_mix(spark, small_corpus)))
