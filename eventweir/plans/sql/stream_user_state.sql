SELECT user_id AS user_uuid, count(*) AS events, max(publish_time) AS last_seen,
       last(event ORDER BY publish_time, message_id, event) AS last_event,
       CASE last(event ORDER BY publish_time, message_id, event) FILTER (
               event IN ('track_start', 'track_pause', 'track_stop', 'track_skip', 'sign_out'))
           WHEN 'track_start' THEN 'playing'
           WHEN 'track_pause' THEN 'paused'
           ELSE 'idle' END AS state
FROM valid_messages
WHERE user_id <> ''
GROUP BY user_id
