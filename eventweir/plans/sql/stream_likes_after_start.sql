WITH marks AS (
    SELECT DISTINCT user_id, message_id, publish_time, event FROM valid_messages WHERE user_id <> ''
)
SELECT liked.user_id AS user_uuid, liked.message_id AS like_id, liked.publish_time AS liked_at,
       started.message_id AS start_id, started.publish_time AS started_at
FROM marks AS liked
LEFT JOIN marks AS started
       ON started.user_id = liked.user_id AND started.event = 'track_start'
      AND started.publish_time
          BETWEEN liked.publish_time - INTERVAL 10 MINUTE AND liked.publish_time
WHERE liked.event = 'track_like'
QUALIFY row_number() OVER (
    PARTITION BY user_uuid, like_id, liked_at ORDER BY started_at DESC, start_id DESC) = 1
