WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id,
        unnest([array_to_string(words[first : first + size - 1], ' ') FOR first IN range(1, len(words) - size + 2)]) AS run
    FROM items
), doc_windows AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[first : first + size - 1], ' ') FOR first IN range(1, len(words) - size + 2)]) AS run
    FROM split, (SELECT DISTINCT size FROM items)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS place FROM doc_windows JOIN item_windows USING (run))
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
