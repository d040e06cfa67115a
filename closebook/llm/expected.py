"""Brute-force DuckDB reference SQL, used by the tests to check the queries that have an exact result."""

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM worded
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    first(item_id ORDER BY share DESC, item_id) AS item_id, max(share) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY a.doc_id, b.doc_id
), links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""
