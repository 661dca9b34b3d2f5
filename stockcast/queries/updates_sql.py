"""DuckDB SQL that fully recomputes the ``updates`` results, used as a reference in tests."""

from stockcast.queries.forecasts_sql import PLANNED_SERIES, SMOOTHED_STATES
from stockcast.queries.planning_sql import INVENTORY_PLAN
from stockcast.queries.sales_sql import (
    MONTH_OF_SALE,
    MONTHLY_PANEL,
    MONTHLY_ROLLUP,
    TOTALS,
)

MONTHLY_RUN_BACKFILL = f"""
WITH span AS (SELECT min(received_at) AS earliest, max(received_at) AS latest FROM ledger_lines),
due AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', earliest) + INTERVAL 6 HOUR, latest + INTERVAL 2 MONTH, INTERVAL 1 MONTH
    )) AS run_at FROM span
), seen AS (
    SELECT run_at, source_file, item, received_at > run_at - INTERVAL 1 MONTH AS fresh,
        if(year(sold_at) BETWEEN 2016 AND 2020, pieces, 0) AS pieces,
        if(year(sold_at) BETWEEN 2016 AND 2020, amount, 0) AS amount
    FROM due JOIN ledger_lines ON received_at <= run_at WHERE run_at - INTERVAL 1 MONTH < latest
), leader AS (
    SELECT run_at, item AS top_item FROM seen GROUP BY run_at, item
    QUALIFY row_number() OVER (PARTITION BY run_at ORDER BY sum(amount) DESC, item) = 1
)
SELECT run_at, count(DISTINCT source_file) AS files, count(*) AS lines,
    count(DISTINCT item) AS item_count, count(*) FILTER (fresh) AS new_lines, {TOTALS}, top_item
FROM seen JOIN leader USING (run_at) GROUP BY run_at, top_item
"""

_LATEST_REVISIONS = """
SELECT * FROM ledger_revisions
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY received_at DESC, revision_id DESC) = 1
"""

_MERGED_LINES = f"""
SELECT source_file, item, sold_at, pieces, amount
FROM ledger_lines ANTI JOIN ledger_revisions USING (source_file)
UNION ALL
SELECT source_file, item, sold_at, pieces, amount
FROM (SELECT source_file, unnest(lines, recursive := true) FROM ({_LATEST_REVISIONS}))
WHERE item IS NOT NULL AND sold_at IS NOT NULL AND amount IS NOT NULL
"""

MERGE_REVISED_LEDGERS = f"""
SELECT source_file, revision_id, coalesce(stored, 0) AS lines_before, count(item) AS lines_after, {TOTALS}
FROM (SELECT source_file, count(*) AS stored FROM ledger_lines GROUP BY source_file)
FULL JOIN (SELECT source_file, revision_id FROM ({_LATEST_REVISIONS})) USING (source_file)
LEFT JOIN ({_MERGED_LINES}) USING (source_file)
GROUP BY ALL
"""

UPSERT_MONTHLY_PANEL = f"""
SELECT item, year_month, pieces, amount, CASE
    WHEN item NOT IN (SELECT item FROM ledger_lines WHERE received_at <= '2020-07-01 06:00:00')
        THEN 'inserted'
    WHEN EXISTS (
        FROM ledger_lines l
        WHERE l.item = p.item AND {MONTH_OF_SALE} = year_month AND received_at > '2020-07-01 06:00:00'
    ) THEN 'updated'
    ELSE 'kept' END AS action
FROM ({MONTHLY_PANEL}) p
"""

REPLAN_CHANGED_ITEMS = f"""
WITH merged_lines AS ({_MERGED_LINES}), changed AS (
    SELECT DISTINCT item
    FROM ({MONTHLY_PANEL}) b
    FULL JOIN ({MONTHLY_PANEL.replace("ledger_lines", "merged_lines")}) a USING (item, year_month)
    WHERE b.pieces IS DISTINCT FROM a.pieces OR b.amount IS DISTINCT FROM a.amount
)
SELECT item, b.pieces AS pieces_before, a.pieces AS pieces_after, b.eoq AS eoq_before,
    a.eoq AS eoq_after, b.rop AS rop_before, a.rop AS rop_after
FROM changed ANTI JOIN excluded_items USING (item)
LEFT JOIN ({INVENTORY_PLAN}) b USING (item)
LEFT JOIN ({INVENTORY_PLAN.replace("ledger_lines", "merged_lines")}) a USING (item)
"""

HOLT_WINTERS_STATE_UPDATE = f"""
WITH series AS (
    SELECT item, any_value(y) || list(coalesce(pieces, 0) ORDER BY month) AS y
    FROM (SELECT *, 2021 AS year, unnest([1, 2, 3]) AS month FROM ({PLANNED_SERIES}))
    LEFT JOIN ({MONTHLY_ROLLUP}) USING (item, year, month) GROUP BY item
)
SELECT item, (DATE '2016-01-01' + to_months(n - 1))::DATE AS year_month, y[n] AS actual,
    l AS level, b AS trend, l + b + s[n + 1] AS next_forecast
FROM ({SMOOTHED_STATES}) WHERE n > 60
"""
