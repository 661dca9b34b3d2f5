"""DuckDB reference SQL for the ``catalog`` queries, used in parity tests."""

from stockcast.queries.ingestion_sql import CLEAN_LEDGER_LINES

_ALIAS_LINKS = """
SELECT spelling, min(canonical) AS canonical FROM item_aliases
WHERE spelling IS NOT NULL AND canonical IS NOT NULL GROUP BY spelling
"""

ITEM_FREQUENCY = f"""
SELECT description, count(*) AS lines, row_number() OVER (ORDER BY count(*) DESC, description) AS rank
FROM ({CLEAN_LEDGER_LINES}) WHERE description IS NOT NULL GROUP BY description
"""

CANONICALIZE_ITEMS = f"""
SELECT source_file, row_idx, l.description AS raw_description,
    coalesce(canonical, l.description) AS description,
    coalesce(canonical != l.description, false) AS changed
FROM ({CLEAN_LEDGER_LINES}) l LEFT JOIN ({_ALIAS_LINKS}) ON spelling = l.description
"""

ITEM_ID_MAPPING = f"""
SELECT 'S-' || row_number() OVER (ORDER BY first_file, first_row) AS item, * FROM (
    SELECT description, source_file AS first_file, row_idx AS first_row,
        count(*) OVER (PARTITION BY description) AS lines
    FROM ({CANONICALIZE_ITEMS})
    QUALIFY row_number() OVER (PARTITION BY description ORDER BY source_file, row_idx) = 1
)
"""

ITEM_REGISTRY_UPSERT = f"""
WITH seen AS ({ITEM_ID_MAPPING}), highest AS (
    SELECT coalesce(max(item[3:]::BIGINT), 0) AS number
    FROM item_registry WHERE regexp_full_match(item, 'S-[0-9]{{1,18}}')
)
SELECT r.item, r.description, false AS is_new, coalesce(lines, 0) AS lines
FROM item_registry r LEFT JOIN seen s ON r.description IS NOT DISTINCT FROM s.description
UNION ALL
SELECT 'S-' || ((FROM highest) + row_number() OVER (ORDER BY first_file, first_row)),
    s.description, true, lines
FROM seen s ANTI JOIN item_registry r ON r.description IS NOT DISTINCT FROM s.description
"""

RESOLVE_ALIAS_CHAINS = f"""
WITH RECURSIVE link AS (SELECT * FROM ({_ALIAS_LINKS}) WHERE spelling != canonical), walk AS (
    SELECT spelling, canonical AS reached, [spelling] AS passed FROM link
    UNION ALL
    SELECT w.spelling, l.canonical, list_append(passed, reached)
    FROM walk w JOIN link l ON l.spelling = reached WHERE NOT list_contains(passed, reached)
), ended AS (SELECT * FROM walk WHERE reached NOT IN (SELECT spelling FROM link))
SELECT spelling, reached AS resolved, len(passed)::INT AS hops, reached IS NULL AS looped
FROM link LEFT JOIN ended USING (spelling)
"""
