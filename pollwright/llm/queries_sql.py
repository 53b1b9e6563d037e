"""DuckDB equivalents of the queries that can be expressed in SQL."""

DECONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts),
windows AS (
    SELECT item, words[place:place + 9] AS phrase
    FROM places
    WHERE doc_id IS NULL AND place <= greatest(len(words) - 9, 1)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(phrase))) AS hit
    FROM (SELECT doc_id, place, words[place:place + size - 1] AS phrase
          FROM places, (SELECT DISTINCT len(phrase) AS size FROM windows))
    JOIN windows USING (phrase)
),
found AS (
    SELECT doc_id, list(DISTINCT hit) AS hits, list_sort(list(DISTINCT item)) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(hits), 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated,
       coalesce(len(list_filter(hits, lambda hit: NOT list_contains(hits, hit - 1))), 0) AS n_spans
FROM texts LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL"""

NEAR_DEDUP = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda place: words[place:place + 4])) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(one) AS component_id,
       doc_id = min(one) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id"""
