"""DuckDB SQL equivalents of the ``sales`` queries, used as reference implementations in tests."""

MONTH_OF_SALE = "date_trunc('month', sold_at)::DATE"
TOTALS = "coalesce(sum(pieces), 0) AS pieces, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount"

MONTHLY_ROLLUP = f"""
SELECT item, {MONTH_OF_SALE} AS year_month, year(sold_at)::INT AS year, month(sold_at)::INT AS month,
    count(*) AS lines, {TOTALS}
FROM ledger_lines GROUP BY ALL
"""

MONTHLY_PANEL = f"""
WITH spine AS (
    SELECT item, unnest(range(DATE '2016-01-01', DATE '2021-01-01', INTERVAL 1 MONTH))::DATE AS year_month
    FROM (SELECT DISTINCT item FROM ledger_lines)
)
SELECT s.item, year_month, year(year_month)::INT AS year, month(year_month)::INT AS month, {TOTALS}
FROM spine s LEFT JOIN ledger_lines l ON l.item = s.item AND {MONTH_OF_SALE} = year_month
GROUP BY ALL
"""

RESAMPLE_MONTHLY = f"""
WITH life AS (
    SELECT item, generate_series(min({MONTH_OF_SALE}), max({MONTH_OF_SALE}), INTERVAL 1 MONTH) AS span
    FROM ledger_lines GROUP BY item
), spine AS (SELECT item, last_day(unnest(span)) AS month_end FROM life)
SELECT s.item, month_end, coalesce(sum(pieces), 0) AS pieces
FROM spine s LEFT JOIN ledger_lines l ON l.item = s.item AND last_day(sold_at) = month_end
GROUP BY ALL
"""

WINDOW_RECONCILIATION = """
SELECT item,
    count(*) FILTER (year < 2016) AS lines_before,
    count(*) FILTER (year BETWEEN 2016 AND 2020) AS lines_inside,
    count(*) FILTER (year > 2020) AS lines_after,
    sum(if(year < 2016, amount, 0))::DECIMAL(28, 2) AS amount_before,
    sum(if(year BETWEEN 2016 AND 2020, amount, 0))::DECIMAL(28, 2) AS amount_inside,
    sum(if(year > 2020, amount, 0))::DECIMAL(28, 2) AS amount_after,
    lines_inside = 0 AS only_outside
FROM (SELECT *, year(sold_at) AS year FROM ledger_lines) GROUP BY item
"""

QUANTITY_GAPS = """
SELECT item, count(*) AS lines, count(*) - count(pieces) AS null_pieces,
    count(*) FILTER (pieces = 0) AS zero_pieces,
    sum(if(coalesce(pieces, 0) = 0, amount, 0))::DECIMAL(28, 2) AS amount_without_pieces,
    count(*) FILTER (pieces != pack_size * cases) AS conflicts,
    coalesce(sum(pack_size * cases - pieces), 0) AS conflict_pieces
FROM ledger_lines GROUP BY item
"""

OVERLAPPING_LEDGERS = """
WITH sale AS (
    SELECT DISTINCT source_file, item, sold_at, cases, pieces, amount,
        first_value(source_file) OVER (
            PARTITION BY item, sold_at, cases, pieces, amount ORDER BY received_at, source_file
        ) AS owner
    FROM ledger_lines
), main_owner AS (
    SELECT source_file, owner AS original_file FROM sale WHERE owner != source_file
    GROUP BY source_file, owner
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, owner) = 1
)
SELECT source_file, count(*) AS sale_count, count(*) FILTER (owner != source_file) AS borrowed,
    (sum(amount) FILTER (owner != source_file))::DECIMAL(28, 2) AS borrowed_amount, original_file
FROM sale JOIN main_owner USING (source_file)
GROUP BY source_file, original_file HAVING 2 * borrowed > sale_count
"""

LATE_LEDGER_REVISIONS = f"""
SELECT item, year_month, count(*) FILTER (received_at > due) AS late_lines,
    coalesce(sum(pieces) FILTER (received_at <= due), 0) AS pieces_on_time,
    coalesce(sum(pieces), 0) AS pieces_final,
    sum(if(received_at <= due, amount, 0))::DECIMAL(28, 2) AS amount_on_time,
    sum(amount)::DECIMAL(28, 2) AS amount_final,
    max(received_at::DATE - due::DATE)::INT AS max_days_late
FROM (
    SELECT *, {MONTH_OF_SALE} AS year_month, year_month + INTERVAL '1 month 6 hours' AS due
    FROM ledger_lines
)
GROUP BY item, year_month HAVING late_lines > 0
"""

EXPORT_LINES_CSV = """
SELECT sold_at, nullif(description, '') AS description, pack_size, cases, pieces, amount, item
FROM ledger_lines
"""

STAGE_LINES_BY_YEAR = f"""
SELECT year(sold_at)::INT AS year, count(*) AS lines, count(DISTINCT item) AS item_count,
    count(*) - count(pieces) AS null_pieces, {TOTALS},
    min(sold_at) AS first_sale, max(sold_at) AS last_sale
FROM ledger_lines GROUP BY ALL
"""
