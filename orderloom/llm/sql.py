"""Brute-force DuckDB reference queries for testing the exact corpus queries. Only suitable for small tables."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents WHERE doc_id IS NOT NULL
), sets AS MATERIALIZED (
    SELECT row, doc_id, list_distinct([
        array_to_string(words[place : place + 3], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 3, sign(len(words))))
    ]) AS shingles
    FROM worded
), held AS (
    SELECT row, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row, b.row AS partner
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.row <> b.row
    GROUP BY a.row, b.row, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached (row, doc_id) AS (
    SELECT row, doc_id FROM sets
    UNION SELECT partner, doc_id FROM reached JOIN links USING (row)
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.row = sets.row) AS component_id,
       (SELECT count(*) FROM links WHERE links.row = sets.row) AS n_links
FROM sets
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT list(DISTINCT least(len(words), 10)) AS sizes FROM worded WHERE item IS NOT NULL AND len(words) > 0
), runs AS MATERIALIZED (
    SELECT row, item, size, unnest([
        {'place': place, 'run': array_to_string(words[place : place + size - 1], ' ')}
        FOR place IN generate_series(1, len(words) - size + 1)
    ], recursive := true)
    FROM (SELECT *, unnest((SELECT sizes FROM sizes)) AS size FROM worded)
    WHERE item IS NULL OR size = least(len(words), 10)
), hits AS (
    SELECT text.row, list_unique(flatten(list(range(text.place, text.place + text.size)))) AS n_hit,
           list_sort(list(DISTINCT test.item)) AS items
    FROM runs text JOIN runs test USING (run)
    WHERE text.item IS NULL AND test.item IS NOT NULL GROUP BY text.row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0)::BIGINT AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row) WHERE item IS NULL
"""

REPEATED_PASSAGES = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, strlen(coalesce(text, '')) AS n_bytes,
           encode(coalesce(text, '')) AS data
    FROM documents WHERE doc_id IS NOT NULL
), bytes AS MATERIALIZED (
    SELECT row, doc_id, place, data[place : place + 49] AS string
    FROM (SELECT *, unnest(generate_series(1, n_bytes)) AS place FROM texts)
), judged AS (
    SELECT row, place, hex(string[1:1]) AS byte, octet_length(string) = 50 AND doc_id > first_id AS is_repeat
    FROM bytes JOIN (SELECT string, min(doc_id) AS first_id FROM bytes GROUP BY string) USING (string)
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM judged
), cut AS (
    SELECT row, count(*) FILTER (is_removed) AS n_removed, count(*) FILTER (is_removed AND NOT follows) AS n_spans,
           string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM (SELECT *, lag(is_removed, 1, false) OVER (PARTITION BY row ORDER BY place) AS follows FROM marked)
    GROUP BY row
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
       sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN cut USING (row)
"""
