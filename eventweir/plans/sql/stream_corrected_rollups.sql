SELECT event, stamp AS "timestamp", delivery_time::DATE AS batch_day,
       (row_number() OVER days)::INT AS revision, count(*) AS added,
       (sum(count(*)) OVER days)::BIGINT AS total
FROM valid_messages
GROUP BY event, stamp, batch_day
WINDOW days AS (PARTITION BY event, stamp ORDER BY batch_day)
