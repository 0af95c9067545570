SELECT event_id AS event_uuid,
       count(*) FILTER (source = 'live') AS live_rows,
       count(*) FILTER (source = 'file') AS file_lines,
       count(DISTINCT payload) AS payloads,
       min(publish_time) AS first_time, max(publish_time) AS last_time,
       CASE WHEN payloads > 1 THEN 'conflict'
            WHEN live_rows > 0 AND file_lines > 0 THEN 'both_sources'
            WHEN live_rows = 0 THEN 'file_repeat'
            WHEN count(DISTINCT message_id) > 1 THEN 'producer_retry'
            ELSE 'redelivery' END AS cause
FROM valid_inputs
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
