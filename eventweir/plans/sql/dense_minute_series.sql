WITH grid AS (
    SELECT event, day, day + to_seconds(unnest(range(1440)) * 60 + 59) AS stamp
    FROM (SELECT DISTINCT event, date_trunc('day', publish_time) AS day FROM valid_messages)
)
SELECT event, stamp AS "timestamp", count(message_id) AS total,
       sum(total) OVER (PARTITION BY event, day ORDER BY stamp)::BIGINT AS day_total,
       sum(total) OVER (PARTITION BY event ORDER BY stamp RANGE INTERVAL 14 MINUTE PRECEDING)
           / 15 AS mean_15
FROM grid LEFT JOIN valid_messages USING (event, stamp)
GROUP BY event, day, stamp
