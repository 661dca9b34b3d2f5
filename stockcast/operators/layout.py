"""Detect the ledger's header row and column positions within a sheet.

Hand-edited sheets vary in title rows, header offset and column order. Three fixed header labels serve
as anchors, and the other columns are located by their offset from those. Column indexes are 1-based.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.settings import HeaderConfig
from stockcast.sources.workbooks import FILE_ROW

ANCHOR_COLUMNS = ("date_col", "description_col", "department_col")

_STATUS = """CASE
    WHEN header_row IS NULL THEN 'no_header'
    WHEN description_col IS NULL THEN 'no_description'
    WHEN department_col IS NULL THEN 'no_department'
    WHEN department_col - date_col <= 3 THEN 'too_narrow'
    ELSE 'ok' END"""
_BELOW_HEADER = "status = 'ok' AND row_idx > header_row"
# Salt for joins on source_file: 4,096-row chunks, assigned round-robin to at most 65,536 buckets (stripes).
_JOIN_SALT = "pmod(greatest(row_idx, 0) DIV 4096, 65536)"
_LEDGER_COLUMNS = {
    "date_text": "date_col",
    "description": "description_col",
    "pack_text": "description_col + 1",
    "cases_text": "department_col - 3",
    "pieces_text": "department_col - 2",
    "amount_text": "department_col - 1",
}


def locate_header(
    grid: DataFrame, header_config: HeaderConfig = HeaderConfig()
) -> DataFrame:
    """Return one row per file in a cell grid, with ``header_row``, the anchor columns and a ``status``.

    The header is the first probed row that contains the date label. The other two labels match only
    to its right. ``last_stripe`` is the file's highest salt value, used by ``crop_to_header``.
    """
    # Pack the row number into the high 32 bits of a long so that min() picks the first header's column.
    # min() over structs would give the same result, but requires sorting the whole grid.
    packed_anchors = (
        F.expr(
            f"min(shiftleft(bigint(header_row), 32) + coalesce({name}, 0)) AS {name}"
        )
        for name in ANCHOR_COLUMNS
    )
    by_file = _with_anchors(grid, header_config).groupBy("source_file")
    layouts = by_file.agg(
        *packed_anchors, F.expr(f"max({_JOIN_SALT}) AS last_stripe")
    ).selectExpr(
        "source_file",
        "int(shiftright(date_col, 32)) AS header_row",
        *(f"nullif(int({name} & 4294967295), 0) AS {name}" for name in ANCHOR_COLUMNS),
        "last_stripe",
    )
    return layouts.withColumn("status", F.expr(_STATUS))


def crop_to_header(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the grid rows below a valid header and a ``FILE_ROW`` per file, each with the file's layout.

    The join key is salted to spread a large sheet across many tasks. Salt value -1
    matches no row and becomes the ``FILE_ROW``.
    """
    salted_layouts = layouts.selectExpr(
        "*", "explode(sequence(-1, last_stripe)) AS stripe"
    )
    salted_grid = grid.selectExpr("*", f"{_JOIN_SALT} AS stripe")
    # Layouts grow with the grid, so neither side is broadcast; a shuffle hash join avoids sorting the grid.
    joined = salted_grid.join(
        salted_layouts.hint("shuffle_hash"), ["source_file", "stripe"], "right"
    )
    cropped = joined.filter(f"stripe = -1 OR ({_BELOW_HEADER})")
    return cropped.fillna(FILE_ROW, "row_idx")


def crop_blocks(
    blocks: DataFrame, header_config: HeaderConfig = HeaderConfig()
) -> DataFrame:
    """Apply the equivalent of ``locate_header`` and ``crop_to_header`` to decoded workbooks, without a shuffle.

    A file's ``status`` may also be ``unreadable``, in which case ``error`` is set.
    """
    candidates = F.filter(
        "top_rows",
        lambda row: (row["row_idx"] <= header_config.probe_rows)
        & F.array_contains(row["cells"], header_config.date),
    )
    headers = blocks.withColumn("header", F.get(candidates, 0)).select("*", "header.*")
    layouts = _with_anchors(headers, header_config).selectExpr(
        "source_file",
        "received_at",
        "error",
        "header_row",
        *ANCHOR_COLUMNS,
        f"if(error IS NULL, {_STATUS}, 'unreadable') AS status",
        "rows",
    )
    exploded = layouts.select("*", F.inline_outer("rows")).drop("rows")
    return exploded.filter(f"row_idx = {FILE_ROW} OR ({_BELOW_HEADER})")


def select_by_anchor(cropped: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract the six ledger text columns from cropped rows. Empty and missing cells become null."""
    return cropped.selectExpr(
        "source_file",
        "row_idx",
        *(
            f"nullif(get(cells, {position} - 1), '') AS {name}"
            for name, position in _LEDGER_COLUMNS.items()
        ),
        *extra_cols,
    )


def _with_anchors(df: DataFrame, header_config: HeaderConfig) -> DataFrame:
    """Add anchor positions for each candidate header row; ``header_row`` is null for all other rows."""
    in_probe_range = F.expr(f"row_idx BETWEEN 1 AND {header_config.probe_rows}")
    date_col = F.when(
        in_probe_range, F.nullifzero(F.array_position("cells", header_config.date))
    )
    cells_after_date = F.expr("slice(cells, date_col + 1, size(cells))")

    def find_column(label: str) -> Column:
        return (
            F.nullifzero(F.array_position(cells_after_date, label)) + F.col("date_col")
        ).cast("int")

    return df.withColumn("date_col", date_col.cast("int")).withColumns(
        {
            "header_row": F.expr("if(date_col IS NULL, NULL, row_idx)"),
            "description_col": find_column(header_config.description),
            "department_col": find_column(header_config.department),
        }
    )
