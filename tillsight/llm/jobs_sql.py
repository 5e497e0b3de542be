"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Tests compare job output against them."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *,
        CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
            AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    'ok' AS status
FROM referred
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS content
    FROM documents, unnest(string_split(nullif(text, ''), chr(10))) WITH ORDINALITY AS pieces(line, place)
), marked AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS is_boilerplate FROM lines
)
SELECT doc_id,
    CASE WHEN any_value(text) IS NOT NULL
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') END AS text,
    count(line) AS n_lines,
    count(line) FILTER (is_boilerplate) AS n_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
