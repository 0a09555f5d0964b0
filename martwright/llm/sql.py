"""DuckDB reference queries for the audit reports expressible in SQL. Not optimized for scale."""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER fifty = 50, string_agg(word, ' ') OVER fifty, NULL) AS passage
    FROM words
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
           passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts
LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, if(len(words) < 2, words, list_distinct(
        [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words[:-2], words[2:])])) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members one
    JOIN members other USING (shingle)
    GROUP BY source, target, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, links.target FROM reached JOIN links ON links.source = reached.target
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(target) AS component_id,
       doc_id = min(target) AS kept
FROM sets
JOIN reached USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS size,
           unnest([array_to_string(words[n:n + 9], ' ')
                   FOR n IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
    WHERE doc_id IS NOT NULL
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM words
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + sizes.size)) AS hit
    FROM ahead
    JOIN (SELECT DISTINCT size FROM item_windows) sizes ON sizes.size <= len(ten)
    JOIN item_windows ON run = array_to_string(ten[:sizes.size], ' ')
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
"""
