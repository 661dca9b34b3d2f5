"""DuckDB equivalents of the corpus reports that can be expressed in SQL, run against the same tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS position FROM split),
windows AS (
    SELECT doc_id, position, string_agg(word, ' ') OVER ahead AS phrase
    FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeats AS (SELECT doc_id, position FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
covered AS (SELECT DISTINCT doc_id, unnest(range(position, position + 50)) AS position, true AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (WHERE removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN tokens USING (doc_id) LEFT JOIN covered USING (doc_id, position)
GROUP BY doc_id
"""
