"""Data quality checks for planner lists: invalid entries and item id drift between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import materialize
from stockcast.operators import items
from stockcast.operators.aliases import build_alias_mapping
from stockcast.operators.relational import distinct_keys, join_lookup
from stockcast.settings import Calendar
from stockcast.sources.planner_lists import PlannerLists


def review_entries(
    lists: PlannerLists, registry: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return each distinct ``(list_name, entry, value)`` with its count (``copies``) and first matching ``status``.

    ``incomplete`` entries lack a field, and an ``unknown_item`` is not in the registry. An alias is ``overruled``
    if another target for its spelling sorts first, or a ``self_alias`` if it maps to itself. An ``idle_year`` is
    outside the calendar, or is its last year, which is already the default price year. All other entries are ``ok``.
    """

    def count_entries(df: DataFrame, entry_expr: str, value_expr: str) -> DataFrame:
        return (
            df.selectExpr(f"{entry_expr} AS entry", f"{value_expr} AS value")
            .groupBy("entry", "value")
            .count()
        )

    def assign_status(entries: DataFrame, list_name: str, **rules: str) -> DataFrame:
        cases = " ".join(
            f"WHEN {condition} THEN '{status}'" for status, condition in rules.items()
        )
        status = f"CASE {cases} ELSE 'ok' END AS status"
        return entries.selectExpr(
            f"'{list_name}' AS list_name",
            "entry",
            "string(value)",
            "count AS copies",
            status,
        )

    registered = registry.selectExpr("item AS entry", "true AS registered").distinct()
    effective_aliases = build_alias_mapping(lists.aliases).toDF("entry", "in_force")
    is_incomplete = "entry IS NULL OR value IS NULL"
    is_unregistered = "registered IS NULL"
    aliases = assign_status(
        join_lookup(
            count_entries(lists.aliases, "spelling", "canonical"),
            effective_aliases,
            "entry",
        ),
        "item_aliases",
        incomplete=is_incomplete,
        overruled="in_force < value",
        self_alias="entry = value",
    )
    exclusions = assign_status(
        join_lookup(
            count_entries(lists.excluded_items, "item", "string(NULL)"),
            registered,
            "entry",
        ),
        "excluded_items",
        incomplete="entry IS NULL",
        unknown_item=is_unregistered,
    )
    price_exceptions = assign_status(
        join_lookup(
            count_entries(lists.price_exceptions, "item", "price_year"),
            registered,
            "entry",
        ),
        "price_exceptions",
        incomplete=is_incomplete,
        unknown_item=is_unregistered,
        idle_year=f"value NOT BETWEEN {calendar.first_year} AND {calendar.last_year - 1}",
    )
    return aliases.union(exclusions).union(price_exceptions)


def id_drift(
    lines: DataFrame,
    files_before: DataFrame,
    files_after: DataFrame,
    lists: PlannerLists,
) -> DataFrame:
    """Compare the ids assigned by two full runs, each over the ``lines`` from its own ``source_file`` set.

    Returns one row per description in either run. ``id_reused`` flags an old id reassigned to ``reused_for``,
    and ``stale`` flags an old id that a planner list references but that no longer belongs to the item.
    """
    first_rows = lines.groupBy("description", "source_file").agg(
        F.min("row_idx").alias("row_idx")
    )
    first_rows = materialize(first_rows)

    def build_id_mapping(files: DataFrame) -> DataFrame:
        run_rows = join_lookup(
            first_rows, files.select("source_file"), "source_file", "left_semi"
        )
        stats = items.canonicalize_description_stats(
            items.description_stats(run_rows), lists.aliases
        )
        return items.assign_item_ids(stats).select("description", "item")

    def flag_listed_ids(entries: DataFrame, flag_col: str) -> DataFrame:
        return (
            distinct_keys(entries, "item")
            .dropna()
            .selectExpr("item AS item_before", f"true AS {flag_col}")
        )

    before = build_id_mapping(files_before)
    after = build_id_mapping(files_after)
    combined = before.toDF("description", "item_before").unionByName(
        after.toDF("description", "item_after"), True
    )
    comparison = combined.groupBy("description").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    for lookup in (
        after.selectExpr(
            "item AS item_before", "true AS id_in_use", "description AS now_means"
        ),
        flag_listed_ids(lists.excluded_items, "excluded"),
        flag_listed_ids(lists.price_exceptions, "price_exception"),
    ):
        comparison = join_lookup(comparison, lookup, "item_before")
    status = """CASE
        WHEN item_before IS NULL THEN 'added' WHEN item_after IS NULL THEN 'dropped'
        WHEN item_before = item_after THEN 'same' ELSE 'renumbered' END"""
    return comparison.fillna(False).selectExpr(
        *combined.columns,
        f"{status} AS status",
        "id_in_use AND status != 'same' AS id_reused",
        "if(id_reused, now_means, NULL) AS reused_for",
        "excluded",
        "price_exception",
        "(excluded OR price_exception) AND status != 'same' AS stale",
    )
