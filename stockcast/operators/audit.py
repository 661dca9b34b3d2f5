"""Data quality checks on stored sales lines: demand distortions, duplicates and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import checkpoint, materialize
from stockcast.functions.months import month_period, run_time
from stockcast.functions.numbers import sum_amount, sum_quantity
from stockcast.operators.relational import join_lookup
from stockcast.settings import Calendar

_SALE = ["item", "sold_at", "cases", "pieces", "amount"]
# Put the hash first so that sorting by this key compares one long instead of five columns.
_SALE_KEY = ["fingerprint", *_SALE]


def quantity_gaps(lines: DataFrame) -> DataFrame:
    """Summarize, per item, lines whose ``pieces`` is null, zero or inconsistent with ``pack_size * cases``."""
    has_conflict = "pieces != pack_size * cases"
    return lines.groupBy("item").agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(pieces IS NULL) AS null_pieces"),
        F.expr("count_if(pieces = 0) AS zero_pieces"),
        sum_amount(where="pieces IS NULL OR pieces = 0").alias("amount_without_pieces"),
        F.expr(f"count_if({has_conflict}) AS conflicts"),
        sum_quantity("pack_size * cases - pieces", where=has_conflict).alias(
            "conflict_pieces"
        ),
    )


def window_reconciliation(
    lines: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return line counts and revenue per item before, inside and after the calendar's year range."""
    predicates = {
        "before": f"year < {calendar.first_year}",
        "inside": f"year BETWEEN {calendar.first_year} AND {calendar.last_year}",
        "after": f"year > {calendar.last_year}",
    }
    counts = [
        F.expr(f"count_if({predicate}) AS lines_{period}")
        for period, predicate in predicates.items()
    ]
    amounts = [
        sum_amount(where=predicate).alias(f"amount_{period}")
        for period, predicate in predicates.items()
    ]
    totals = (
        lines.withColumn("year", F.year("sold_at"))
        .groupBy("item")
        .agg(*counts, *amounts)
    )
    return totals.selectExpr("*", "lines_inside = 0 AS only_outside")


def late_restatements(lines: DataFrame) -> DataFrame:
    """Return the item-months restated by ledgers that arrived after that month's run."""
    month = month_period("sold_at")
    is_late = F.col("received_at") > run_time(F.add_months(month, 1))
    totals = (
        lines.withColumns({"year_month": month, "late": is_late})
        .groupBy("item", "year_month")
        .agg(
            F.expr("count_if(late) AS late_lines"),
            sum_quantity(where="NOT late").alias("pieces_on_time"),
            sum_quantity().alias("pieces_final"),
            sum_amount(where="NOT late").alias("amount_on_time"),
            sum_amount().alias("amount_final"),
            F.expr(
                "datediff(max(received_at), add_months(year_month, 1)) AS max_days_late"
            ),
        )
    )
    return totals.filter("late_lines > 0")


def overlapping_ledgers(lines: DataFrame, overlap_threshold: float = 0.5) -> DataFrame:
    """Return files whose fraction of distinct sales first seen in another file exceeds ``overlap_threshold``.

    To avoid pairwise file comparisons, each sale is attributed to the first file that contained it and
    each file's sales are counted per original file. A sale copied a million times costs a million rows.
    """
    sales = lines.withColumn("fingerprint", F.xxhash64(*_SALE))
    # A line with a unique fingerprint cannot be a duplicate, so only the rest need a full comparison.
    duplicate_fingerprints = (
        sales.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    sales_by_file = checkpoint(
        join_lookup(
            sales, materialize(duplicate_fingerprints), "fingerprint", "left_semi"
        )
        .groupBy(*_SALE_KEY, "source_file")
        .agg(
            F.expr("min(received_at) AS received_at"), F.expr("count(*) - 1 AS repeats")
        )
    )
    file_stats = _summarize_overlaps(sales_by_file).join(
        lines.groupBy("source_file").count(), "source_file"
    )
    return file_stats.selectExpr(
        "source_file",
        "count - repeats AS sale_count",
        "borrowed",
        "borrowed_amount",
        "original_file",
    ).filter(F.col("borrowed") > F.col("sale_count") * overlap_threshold)


def _summarize_overlaps(sales_by_file: DataFrame) -> DataFrame:
    """Count each file's internal duplicates and sales first seen elsewhere, and find its top original file."""
    earliest_file = F.expr("min(struct(received_at, source_file)).source_file AS owner")
    totals_by_origin = (
        join_lookup(
            sales_by_file,
            sales_by_file.groupBy(_SALE_KEY).agg(earliest_file),
            _SALE_KEY,
        )
        .groupBy("source_file", F.expr("nullif(owner, source_file) AS lender"))
        .agg(
            F.expr("count(*) AS sales"),
            F.expr("sum(repeats) AS repeats"),
            F.expr("sum(amount) AS amount"),
        )
    )
    is_overlap = "lender IS NOT NULL"
    return totals_by_origin.groupBy("source_file").agg(
        F.expr("sum(repeats) AS repeats"),
        F.expr(f"sum(sales) FILTER (WHERE {is_overlap}) AS borrowed"),
        sum_amount(where=is_overlap).alias("borrowed_amount"),
        F.expr(
            f"min_by(lender, struct(-sales, lender)) FILTER (WHERE {is_overlap}) AS original_file"
        ),
    )
