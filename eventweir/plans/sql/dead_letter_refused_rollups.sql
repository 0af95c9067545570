SELECT 'rollup' AS stage, 'unknown_field' AS reason, event, count(*) AS total,
       epoch(stamp)::BIGINT AS window_seconds
FROM valid_messages
GROUP BY event, stamp
