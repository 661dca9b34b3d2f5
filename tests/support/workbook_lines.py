"""Expected ledger lines, built by running the reference SQL on decoded workbook cells."""

import tempfile
from functools import cache
from pathlib import Path

from stockcast.queries import ingestion
from stockcast.queries.catalog_sql import CANONICALIZE_ITEMS, ITEM_ID_MAPPING
from stockcast.queries.ingestion_sql import CLEAN_LEDGER_LINES
from tests.support.builders import write_tables
from tests.support.compare import result_of, fetch_sql_rows

_LINES_WITH_IDS = f"""
SELECT l.* REPLACE (c.description AS description), item
FROM ({CLEAN_LEDGER_LINES}) l JOIN ({CANONICALIZE_ITEMS}) c USING (source_file, row_idx)
JOIN ({ITEM_ID_MAPPING}) m ON m.description IS NOT DISTINCT FROM c.description
"""


@cache
def as_cell_tables(spark, tables: str) -> str:
    """Write input tables whose ``ledger_cells`` holds the decoded workbooks from ``tables``."""
    return write_tables(
        Path(tempfile.mkdtemp(prefix="decoded-")),
        ledger_cells=result_of(ingestion.scan_workbooks, spark, tables),
        item_aliases=fetch_sql_rows("FROM item_aliases", tables),
    )


@cache
def workbook_lines(spark, tables: str) -> list[dict]:
    return fetch_sql_rows(_LINES_WITH_IDS, as_cell_tables(spark, tables))
