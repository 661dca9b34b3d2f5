"""Tests for fuzzy matching. All misspelled names are synthetic."""

import random
from itertools import product
from string import ascii_lowercase, ascii_uppercase

import pytest

from stockcast.operators import similarity
from stockcast.operators.similarity import candidate_pairs, fuzzy_match
from stockcast.queries import catalog
from stockcast.queries.catalog_sql import ITEM_ID_MAPPING
from tests.support.builders import make_df
from tests.support.by_hand import edit_distance
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows

ASCII_UPPERCASE_TABLE = str.maketrans(ascii_lowercase, ascii_uppercase)


def find_within_two_edits(probe: str, targets) -> list[tuple[int, str]]:
    candidates = (target for target in targets if abs(len(target) - len(probe)) <= 2)
    distances = ((edit_distance(probe, target), target) for target in candidates)
    return [(distance, target) for distance, target in distances if distance <= 2]


def add_typos(text: str, alphabet: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def texts(spark, col_name: str, values):
    return make_df(spark, [(value,) for value in values], f"{col_name} string")


def generate_random_texts(alphabet: str, max_length: int, count: int) -> set[str]:
    rng = random.Random(5)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    }


@pytest.mark.parametrize(
    ("targets", "alphabet"),
    [
        pytest.param(generate_random_texts("AB", 7, 300), "AB", id="short"),
        pytest.param(
            generate_random_texts("Aé特\U0001f33f", 24, 150),
            "Aè特\U0001f33e",
            id="multi-byte",
        ),
        pytest.param(
            {f"HAND SOAP {''.join(code)}" for code in product("0123456", repeat=3)},
            "0189 ",
            id="family",
        ),
        pytest.param(
            {
                f"{a} MILD HAND SOAP WITH ALOE AND LIME {b}"
                for a, b in product(range(12), repeat=2)
            },
            "01 L",
            id="long",
        ),
    ],
)
@pytest.mark.parametrize(
    "crowded", ["false", "true", "bucket % 2 = 0"], ids=["none", "all", "some"]
)
def test_fuzzy_match_returns_exactly_the_pairs_within_two_edits(
    spark, monkeypatch, targets, alphabet, crowded
):
    monkeypatch.setattr(similarity, "_CROWDED", crowded)
    rng = random.Random(6)
    probes = {
        add_typos(text, alphabet, rng) for text in rng.choices(sorted(targets), k=300)
    }
    matches_df = fuzzy_match(
        texts(spark, "probe", probes), texts(spark, "target", targets)
    )
    assert sorted(
        (row.probe, row.distance, row.target) for row in matches_df.collect()
    ) == sorted(
        (probe, *match)
        for probe in probes
        for match in find_within_two_edits(probe, targets)
    )


@pytest.mark.parametrize("stem_length", [32, 300, 2_000])
def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, stem_length):
    stem = "".join(random.Random(7).choices(ascii_uppercase, k=stem_length))

    def make_names_df(start: int, size: int):
        return spark.range(start, start + size).selectExpr(
            "id", f"'{stem}' || left(md5(string(id)), 8) AS name"
        )

    # Every other probe also has a typo in the shared prefix.
    probe_expr = f"if(id % 2 = 0, name, overlay(name, '?', int(id * 37 % {stem_length}) + 1)) AS probe"
    candidates_df = candidate_pairs(
        make_names_df(0, 200).selectExpr(probe_expr),
        make_names_df(100, 5_000).selectExpr("name AS target"),
    )
    assert 100 <= candidates_df.count() < 1_000


def test_alias_candidates_suggest_nearest_registered_items(spark, tables):
    registry = fetch_sql_rows(
        "FROM item_registry WHERE description IS NOT NULL ORDER BY item DESC", tables
    )
    normalized_registry = {
        entry["description"].translate(ASCII_UPPERCASE_TABLE): entry
        for entry in registry
    }
    known_descriptions = {entry["description"] for entry in registry} | {None}

    def build_suggestion(row: dict) -> dict:
        matches = [
            (
                distance,
                normalized_registry[target]["item"],
                normalized_registry[target]["description"],
            )
            for distance, target in find_within_two_edits(
                row["description"].translate(ASCII_UPPERCASE_TABLE), normalized_registry
            )
        ]
        best_match = dict(
            zip(("distance", "item", "suggestion"), min(matches, default=[None] * 3))
        )
        return {"description": row["description"], "lines": row["lines"]} | best_match

    unregistered_rows = [
        row
        for row in fetch_sql_rows(ITEM_ID_MAPPING, tables)
        if row["description"] not in known_descriptions
    ]
    assert_same_rows(
        collect_rows(catalog.alias_candidates(spark, tables)),
        list(map(build_suggestion, unregistered_rows)),
    )
