"""Helpers for building small test corpora. All text is synthetic."""

import random

from stockcast.llm.tables import SCHEMAS

SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti".split(),
    "bb": "sch ung ach ber keit ü pf tz".split(),
    "cc": "да ко ли мы но ру ся те".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\x00",
    "é",
    "a b c",
    "12 345 !!!",
    "🙂 🙂",
    "İß",
]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark, rows, schema: str):
    return spark.createDataFrame(list(rows), SCHEMAS.get(schema, schema))


def documents(spark, texts):
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id bigint, text string")


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def runs(positions: set[int]) -> list[dict]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]
