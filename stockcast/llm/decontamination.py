"""Finding benchmark questions in documents even after their numbers, names or units were changed.

Texts become templates, in which those tokens are typed placeholders. Windows of the templates are
joined by hash, and the matches that line up are checked for a consistent filling of the slots. Only
built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.evaluation import evaluate_once
from stockcast.llm.common.documents import join_on_document_key, document_key
from stockcast.llm.common.staging import broadcast_if_small, save

# Numbers that are written out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen
""".split()
# Units of length, mass, volume, time, speed, temperature, share and money.
UNITS = """
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots degree degrees celsius fahrenheit kelvin ° percent %
    cent cents dollar dollars euro euros yen peso pesos $ € £ ¥
""".split()

# Words, numbers, and the signs that belong to a number. Other punctuation only separates tokens.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\d+(?:[.,]\d+)*+|[$€£¥](?=\d)|(?<=\d)[%°]|(?<=\d ?)[-+*/=×÷^](?= ?\d)|\p{N}"
_NAME_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"
_NUMBER_SLOT = "<number>"
_UNIT_SLOT = "<unit>"
_NAME_SLOT = "<name>"
# Capitals mark names but do not survive a change of case, so every text is also read without names.
_VIEWS = ("with_names", "without_names")


@dataclass(frozen=True)
class TemplateSettings:
    """A document holds an item if matching windows cover ``min_tokens`` of it, or all of a shorter item.

    Slots may be filled differently only where the windows that line up have ``min_fixed_tokens`` between
    them that are no placeholders, since any two lists of numbers would match otherwise. Unchanged windows
    always count. An item shorter than ``window`` is one window, and one shorter than ``min_fixed_tokens``
    matches nothing.
    """

    window: int = 8
    min_tokens: int = 13
    min_fixed_tokens: int = 4


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` found, ``matched_tokens`` and ``reparameterised``.

    ``benchmark`` has rows of ``(item_id, text)``. Case, punctuation and spacing are ignored. Numbers may
    change freely. Names (capitalised words) and units must be replaced one for one throughout a match;
    where they are not, only its unchanged windows count. ``matched_tokens`` is that of the best-covered
    item, and ``reparameterised`` says that some slot was filled differently.

    Null and empty texts match nothing, on either side. Ids may be null or repeat, repeated items count
    once, and repeated documents get the same answer. Texts of any length are searched whole, and with an
    empty benchmark all are clean. An empty table stays empty. The new columns replace any of the same names.
    """
    per_document = (
        find_benchmark_matches(docs, benchmark, settings)
        .groupBy("key")
        .agg(
            F.lit(True).alias("contaminated"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    flagged = join_on_document_key(docs, save(per_document)).withColumn(
        "item_ids", F.coalesce("item_ids", F.array())
    )
    return flagged.fillna(
        {"contaminated": False, "matched_tokens": 0, "reparameterised": False}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """The rows that ``flag_contamination`` finds clean, unchanged."""
    return join_on_document_key(
        docs,
        save(
            find_benchmark_matches(docs, benchmark, settings).select("key").distinct()
        ),
        "left_anti",
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """``(key, item_id, matched_tokens, reparameterised)`` for each item that a document holds."""
    index = save(_item_windows(benchmark, settings))
    kinds = {
        (False, settings.window),
        *map(tuple, index.select("literal", "width").distinct().collect()),
    }
    shapes = [
        (view, width)
        for literal, width in sorted(kinds)
        for view in (["tokens"] if literal else _VIEWS)
    ]
    windows = _document_windows(docs, shapes)
    known = windows.join(
        broadcast_if_small(index.select("digest")), "digest", "left_semi"
    )
    hits = known.join(index, "digest").selectExpr(
        "key",
        "item",
        "position - item_position AS shift",
        "sequence(item_position, item_position + width - 1) AS covered",
        "fixed",
        "transform(slots, s -> struct(s.type AS type, s.value AS old, tokens[s.offset] AS new)) AS fillings",
    )

    def union(arrays: str) -> str:
        return f"array_distinct(flatten(collect_set({arrays})))"

    alignments = hits.groupBy("key", "item", "shift").agg(
        F.expr(union("covered")).alias("covered"),
        F.size(F.expr(union("fixed"))).alias("n_fixed"),
        F.expr(union("if(forall(fillings, f -> f.old = f.new), covered, NULL)")).alias(
            "unchanged"
        ),
        F.expr(union("fillings")).alias("fillings"),
    )
    distinctive = F.col("n_fixed") >= settings.min_fixed_tokens
    checked = alignments.withColumn(
        "consistent", distinctive & _is_one_to_one(F.col("fillings"))
    )
    found = checked.groupBy("key", "item").agg(
        F.size(F.expr(union("if(consistent, covered, unchanged)"))).alias(
            "matched_tokens"
        ),
        F.expr(
            "bool_or(consistent AND exists(fillings, f -> f.old != f.new)) AS reparameterised"
        ),
    )
    enough = found.filter(
        f"matched_tokens >= least(item.n_tokens, {settings.min_tokens})"
    )
    return enough.select("key", "item.item_id", "matched_tokens", "reparameterised")


def with_templates(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its case-folded ``tokens`` and, token for token, the two template views."""
    written = F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    rows = evaluate_once(rows, written=written).filter("size(written) > 0")
    rows = evaluate_once(
        rows, tokens="split(lower(upper(array_join(written, ' '))), ' ')"
    )

    def quantity(token: Column) -> Column:
        number = ((token >= "0") & (token < ":")) | token.isin(NUMBER_WORDS)
        return (
            F.when(number, _NUMBER_SLOT)
            .when(token.isin(UNITS), _UNIT_SLOT)
            .otherwise(token)
        )

    def name(token: Column, as_written: Column) -> Column:
        return F.when(
            (token != as_written) & ~_is_slot(token) & as_written.rlike(_NAME_PATTERN),
            _NAME_SLOT,
        ).otherwise(token)

    rows = evaluate_once(rows, without_names=F.transform("tokens", quantity))
    return evaluate_once(
        rows, with_names=F.zip_with("without_names", "written", name)
    ).drop("text", "written")


def _item_windows(benchmark: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Windows that cover every token of the items, with their ``slots`` and their ``fixed`` positions.

    A window of placeholders alone would join with every list of numbers. It is indexed by its ``literal``
    tokens instead, and as a template within the stretches of ``min_tokens`` that have enough fixed ones.
    """
    templates = with_templates(benchmark.select("item_id", "text").distinct())
    views = [
        f"struct({view} AS view, {view not in _VIEWS} AS literal)"
        for view in (*_VIEWS, "tokens")
    ]
    items = templates.filter(F.size("tokens") >= settings.min_fixed_tokens).selectExpr(
        "struct(item_id, xxhash64(tokens) AS digest, size(tokens) AS n_tokens) AS item",
        "tokens",
        "without_names",
        f"inline(array({', '.join(views)}))",
    )
    usual, wide = (
        F.least(F.size("tokens"), F.lit(width))
        for width in (settings.window, settings.min_tokens)
    )
    windows = items.withColumn(
        "width", F.explode(F.array_distinct(F.array(usual, wide)))
    )
    windows = windows.selectExpr(
        "*", "explode(sequence(0, size(tokens) - width)) AS item_position"
    )
    windows = windows.withColumn(
        "window", F.expr("slice(view, item_position + 1, width)")
    )
    cells = F.expr(
        "transform(window, (t, i) -> struct(i AS offset, t AS type, tokens[item_position + i] AS value))"
    )
    words = F.filter(cells, lambda cell: ~_is_slot(cell["type"]))
    windows = evaluate_once(
        windows,
        slots=F.filter(cells, lambda cell: _is_slot(cell["type"])),
        fixed=F.transform(words, lambda cell: F.col("item_position") + cell["offset"]),
    )

    only_quantities = F.forall(
        F.expr("slice(without_names, item_position + 1, width)"), _is_slot
    )
    pattern = F.array_join(
        F.transform(
            "window", lambda token: F.when(_is_slot(token), "_").otherwise("x")
        ),
        "",
    )
    needed = (
        F.when(F.col("literal"), (F.col("width") == usual) & only_quantities)
        .when(
            F.col("width") == usual,
            F.size("fixed") >= min(1, settings.min_fixed_tokens),
        )
        .otherwise(
            (F.size("fixed") >= settings.min_fixed_tokens)
            & pattern.contains("_" * settings.window)
        )
    )
    indexed = windows.filter(needed).withColumn("digest", F.xxhash64("window"))
    return indexed.select(
        "digest", "item", "item_position", "literal", "width", "slots", "fixed"
    ).distinct()


def _document_windows(docs: DataFrame, shapes: list[tuple[str, int]]) -> DataFrame:
    templates = with_templates(docs.select(document_key(), "text"))
    positions = templates.selectExpr(
        "*", "explode(sequence(0, size(tokens) - 1)) AS position"
    )
    digests = [
        F.expr(f"xxhash64(slice({view}, position + 1, {width}))")
        for view, width in shapes
    ]
    tokens = F.expr(
        f"slice(tokens, position + 1, {max(width for _, width in shapes)}) AS tokens"
    )
    windows = positions.select(
        "key", "position", tokens, F.array(*digests).alias("digests")
    )
    return windows.select(
        "key", "position", "tokens", F.explode_outer("digests").alias("digest")
    )


def _is_slot(token: Column) -> Column:
    return token.startswith("<")


def _is_one_to_one(fillings: Column) -> Column:
    """Whether each name or unit has one replacement, and each replacement one origin."""
    pairs = F.filter(fillings, lambda filling: filling["type"] != _NUMBER_SLOT)

    def distinct(side: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(pairs, lambda pair: F.concat(pair["type"], pair[side]))
            )
        )

    return (distinct("old") == F.size(pairs)) & (distinct("new") == F.size(pairs))
