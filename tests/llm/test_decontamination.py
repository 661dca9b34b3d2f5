"""Tests for template-based benchmark decontamination. All questions are synthetic."""

import pytest

from stockcast.llm.common import staging
from stockcast.llm.decontamination import drop_contaminated, flag_contamination
from stockcast.llm.queries import benchmark_decontamination
from stockcast.llm.tables import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support.compare import index_by_key, collect_rows

TEMPLATE = "{} buys {} {} of flour and gives {} {} to {}. How much of the flour does {} have left?"
QUESTION = TEMPLATE.format("Tom", 12, "kg", 5, "kg", "Sara", "Tom")
LONG = f"Größe {generate_text(1, 40, 'bb')}"
NUMBERS = " ".join(map(str, range(30)))
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, LONG),
    (3, "what is the longest river"),
    (4, "Yes."),
]
BENCHMARK_ITEMS += [(5, None), (6, NUMBERS), (None, generate_text(5, 20))]
# Maps each text to its matching benchmark item IDs and whether the template parameters differ.
CONTAMINATED_CASES = {
    f"{generate_text(2, 30)} {QUESTION} {generate_text(3, 30)}": ([1], False),
    QUESTION.upper(): ([1], False),
    QUESTION.title(): ([1], False),
    QUESTION.lower().replace(" ", " ,\n"): ([1], False),
    TEMPLATE.format("Émile", "1,250.5", "pounds", "three", "pounds", "Li", "Émile"): (
        [1],
        True,
    ),
    LONG.upper(): ([2], False),
    " ".join(LONG.split()[10:23]): ([2], False),
    " ".join([*LONG.split()[:10], "inserted", *LONG.split()[10:20]]): ([2], False),
    f"So what is the longest river? {generate_text(4, 100_000)} {QUESTION}": (
        [1, 3],
        False,
    ),
    generate_text(5, 30): ([], False),
}
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS,
    TEMPLATE.format("Ann", 7, "kg", 2, "kg", "Bob", "Bob"),
    TEMPLATE.format("Ann", 7, "kg", 2, "grams", "Bob", "Ann"),
    " ".join(LONG.split()[10:22]),
    "Yes. What is the longest road?",
    " ".join(map(str, range(100, 200))),
]


@pytest.mark.parametrize("broadcast_rows", [staging.BROADCAST_ROWS, 0])
def test_flags_contamination_without_false_positives(
    spark, configure, monkeypatch, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(staging, "BROADCAST_ROWS", broadcast_rows)
    rows = collect_rows(
        flag_contamination(
            documents(spark, [*CONTAMINATED_CASES, *CLEAN_TEXTS]),
            table(spark, BENCHMARK_ITEMS, "benchmark"),
        )
    )
    assert len(rows) == len(CONTAMINATED_CASES) + len(CLEAN_TEXTS)
    actual = {
        row["doc_id"]: (row["item_ids"], row["reparameterised"])
        for row in rows
        if row["contaminated"]
    }
    assert actual == dict(enumerate(CONTAMINATED_CASES.values()))
    assert all(
        row["item_ids"] == [] and row["matched_tokens"] == 0
        for row in rows
        if not row["contaminated"]
    )


def test_flags_verbatim_and_reparameterised_numeric_questions(spark):
    params_by_template = {
        "How many seconds are in {} hours and {} minutes?": [3, 20],
        "What is the median of {}, {}, {}, {}, {}?": [3, 9, 4, 7, 12],
        "Find the mean of the numbers " + "{}, " * 8: range(12, 34, 3),
        "Give the sum of " + "{}, " * 20: range(40, 60),
        "Sort " + "{}, " * 20 + "in ascending order": range(80, 60, -1),
    }
    items = [
        (item_id, template.format(*params))
        for item_id, (template, params) in enumerate(params_by_template.items())
    ]
    expected = {
        f"{generate_text(1, 9)} {text} {generate_text(2, 9)}": ([item_id], False)
        for item_id, text in items
    }
    expected |= {
        template.format(*range(100, 120)): ([item_id], True)
        for item_id, template in enumerate(params_by_template)
    }
    items += [(10, "What is 12 + 7?"), (11, NUMBERS), (12, "5 kg, 7 kg, 9 kg")]
    expected |= {
        f"Try this: {text}": ([item_id], False) for item_id, text in items[-3:]
    }
    hard_negatives = [
        "How many seconds are in 3 hours and 20 apples?",
        "How many days are in 3 days and 20 days?",
        "What is the median of 3, 9, 4?",
        "Give the sum of 1, 3, 5, 7, 9, 11, 13 and stop",
        "What is 3 + 4?",
        "6 kg, 8 kg, 10 kg",
        " ".join(map(str, range(100, 200))),
    ]
    expected |= dict.fromkeys(hard_negatives, ([], False))
    rows = collect_rows(
        flag_contamination(documents(spark, expected), table(spark, items, "benchmark"))
    )
    assert {
        row["text"]: (row["item_ids"], row["reparameterised"]) for row in rows
    } == expected


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = documents(
        spark,
        [(1, QUESTION), (1, "clean"), (1, "clean"), (None, QUESTION), (None, None)],
    )
    clean_df = drop_contaminated(docs_df, table(spark, BENCHMARK_ITEMS, "benchmark"))
    assert sorted(map(tuple, clean_df.collect()), key=str) == [
        (1, "clean"),
        (1, "clean"),
        (None, None),
    ]
    assert drop_contaminated(docs_df, table(spark, [], "benchmark")).count() == 5


def test_report_flags_documents_containing_benchmark_items(spark, sample_tables):
    docs, items = (
        collect_rows(read_corpus_table(spark, sample_tables, name))
        for name in ("documents", "benchmark")
    )
    report = index_by_key(
        collect_rows(benchmark_decontamination(spark, sample_tables)), "doc_id"
    )
    assert any(row["contaminated"] for row in report.values())
    for doc in docs:
        text = doc["text"].casefold()
        expected_item_ids = [
            item["item_id"] for item in items if item["text"].casefold() in text
        ]
        assert report[doc["doc_id"]]["item_ids"] == expected_item_ids
