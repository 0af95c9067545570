WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 13) AS size,
           unnest(list_transform(range(1, greatest(len(words) - 12, 1) + 1),
                                 lambda place: array_to_string(words[place:place + 12], ' '))) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), ahead AS (
    SELECT id, place, list(word) OVER (PARTITION BY id ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts WHERE NOT is_item)
), passages AS (
    SELECT id, place, size, array_to_string(words[1:size], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM ahead)
), hits AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS place
          FROM passages JOIN windows USING (size, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
