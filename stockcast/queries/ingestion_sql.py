"""DuckDB reference SQL for the sheet queries in ``ingestion``, used in parity tests."""

LOCATE_HEADER = """
WITH cell AS (
    SELECT source_file, row_idx, unnest(cells) AS text, generate_subscripts(cells, 1)::INT AS col
    FROM ledger_cells WHERE row_idx BETWEEN 1 AND 12
), anchor AS (
    SELECT source_file, row_idx AS header_row, col AS date_col FROM cell WHERE text = 'DATE'
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_idx, col) = 1
), layout AS (
    SELECT f.source_file, header_row, date_col,
        min(col) FILTER (text = 'ITEM DESCRIPTION') AS description_col,
        min(col) FILTER (text = 'DEPARTMENT') AS department_col
    FROM (SELECT DISTINCT source_file FROM ledger_cells) f
    LEFT JOIN anchor a ON a.source_file = f.source_file
    LEFT JOIN cell c ON c.source_file = f.source_file AND row_idx = header_row AND col > date_col
    GROUP BY ALL
)
SELECT *, CASE
    WHEN header_row IS NULL THEN 'no_header'
    WHEN description_col IS NULL THEN 'no_description'
    WHEN department_col IS NULL THEN 'no_department'
    WHEN department_col - date_col - 1 < 3 THEN 'too_narrow'
    ELSE 'ok' END AS status
FROM layout
"""

SELECT_LEDGER_COLUMNS = f"""
SELECT source_file, row_idx,
    nullif(cells[date_col], '') AS date_text,
    nullif(cells[description_col], '') AS description,
    nullif(cells[description_col + 1], '') AS pack_text,
    nullif(cells[department_col - 3], '') AS cases_text,
    nullif(cells[department_col - 2], '') AS pieces_text,
    nullif(cells[department_col - 1], '') AS amount_text
FROM ledger_cells JOIN ({LOCATE_HEADER}) USING (source_file)
WHERE status = 'ok' AND row_idx > header_row
"""

_NUMBER = "'-?[0-9]{1,12}([.][0-9]+)?'"
_SOLD_AT = """CASE
    WHEN regexp_matches(date_text, '0000') THEN NULL
    WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(date_text, '%Y-%m-%d')
    WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(date_text, '%m/%d/%Y') END"""

_CHECKED_ROWS = f"""
SELECT *, {_SOLD_AT} AS sold_at, regexp_extract(pack_text, '[0-9]+') AS digits, CASE
    WHEN date_text IS NULL THEN 'no_date'
    WHEN amount_text IS NULL THEN 'no_amount'
    WHEN sold_at IS NULL THEN 'bad_date'
    WHEN coalesce(length(digits), 0) NOT BETWEEN 1 AND 9 THEN 'bad_pack'
    WHEN NOT regexp_full_match(cases_text, {_NUMBER}) THEN 'bad_cases'
    WHEN NOT regexp_full_match(pieces_text, {_NUMBER}) THEN 'bad_pieces'
    WHEN NOT regexp_full_match(amount_text, {_NUMBER}) THEN 'bad_amount' END AS reason
FROM ({SELECT_LEDGER_COLUMNS})
"""

CLEAN_LEDGER_LINES = f"""
WITH kept AS MATERIALIZED (SELECT * FROM ({_CHECKED_ROWS}) WHERE reason IS NULL), split AS (
    SELECT *, split_part(amount_text, '.', 2) || '00' AS decimals,
        (ltrim(split_part(amount_text, '.', 1), '-') || decimals[:2])::BIGINT AS cents,
        rtrim(decimals[3:], '0') AS rest,
        cents + (rest > '5' OR (rest = '5' AND cents % 2 = 1))::INT AS rounded
    FROM kept
)
SELECT source_file, row_idx, sold_at, description, digits::INT AS pack_size,
    cases_text::DOUBLE AS cases, coalesce(pieces_text::DOUBLE, pack_size * cases) AS pieces,
    (if(amount_text[1] = '-', -rounded, rounded) * 0.01)::DECIMAL(18, 2) AS amount
FROM split
"""

REJECTED_LEDGER_ROWS = f"""
SELECT source_file, row_idx, reason,
    CASE reason
        WHEN 'bad_date' THEN date_text WHEN 'bad_pack' THEN pack_text
        WHEN 'bad_cases' THEN cases_text WHEN 'bad_pieces' THEN pieces_text
        WHEN 'bad_amount' THEN amount_text END AS bad_text,
    reason LIKE 'bad%' AS fatal
FROM ({_CHECKED_ROWS}) WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, 0, status, NULL, true FROM ({LOCATE_HEADER}) WHERE status != 'ok'
"""
