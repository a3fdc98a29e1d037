"""DuckDB reference queries for the two audit jobs that compare word n-grams."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([words[k:k + 9] FOR k IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM worded WHERE side = 'item' AND len(words) > 0
), places AS (
    SELECT id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM worded WHERE side = 'document'
), ahead AS (
    SELECT id, place, list(word) OVER next_ten AS words
    FROM places
    WINDOW next_ten AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), stretches AS (
    SELECT id, place, words[:width] AS run
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM stretches JOIN windows USING (run)
), found AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (id) WHERE side = 'document'
"""

REPEATED_PASSAGES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded
), windows AS (
    SELECT *, list(word) OVER ahead AS run
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
        len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS starts_repeat
    FROM windows
), marked AS (
    SELECT doc_id, place, word,
        bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
