WITH marked AS (
    SELECT *, coalesce(publish_time > INTERVAL 30 MINUTE + lag(publish_time) OVER (
        PARTITION BY user_id ORDER BY publish_time), true) AS starts
    FROM valid_messages
    WHERE user_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY publish_time) AS number
    FROM marked
)
SELECT user_id AS user_uuid, min(publish_time) AS started_at, max(publish_time) AS ended_at,
       count(*) AS events, count(*) FILTER (event = 'track_start') AS plays
FROM numbered
GROUP BY user_id, number
HAVING ended_at + INTERVAL 32 MINUTE <= (SELECT max(publish_time) FROM marked)
