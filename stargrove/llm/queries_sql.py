"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

REPEATED_LINES = r"""
WITH cut AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT doc_id, line_no, line,
        translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM cut)
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), referred AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM items WHERE size > 0
), places AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first_word,
        unnest(list_transform(range(1, len(words) - size + 2),
            lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + size)) AS word_no
    FROM places JOIN windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""
