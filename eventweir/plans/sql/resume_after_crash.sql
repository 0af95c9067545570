WITH keyed AS (
    SELECT last(event ORDER BY publish_time, message_id, payload) AS event
    FROM valid_messages WHERE row_key IS NOT NULL GROUP BY row_key
)
SELECT event,
       count(*) FILTER (refusal IS NULL) AS raw_rows,
       (SELECT count(*) FROM keyed WHERE keyed.event = valid_messages.event) AS row_keys,
       count(*) FILTER (
           stamp + INTERVAL 121 SECOND <= (SELECT max(publish_time) FROM valid_messages)
       ) AS rollup_total,
       count(refusal) + count(*) FILTER (row_key IS NULL) AS dead_letters
FROM valid_messages
GROUP BY event
UNION ALL
SELECT NULL, 0, 0, 0, count(*)
FROM rejections
WHERE source = 'live' AND stage = 'decode'
HAVING count(*) > 0
