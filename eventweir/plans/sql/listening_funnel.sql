WITH RECURSIVE steps(step, event) AS (
    VALUES (1, 'sign_in'), (2, 'track_start'), (3, 'track_like'), (4, 'playlist_add')
), reached(user_uuid, day, step, reached_at) AS (
    SELECT user_uuid, day, 1, min(event_time)
    FROM user_events WHERE event_name = 'sign_in' GROUP BY user_uuid, day
    UNION ALL
    SELECT user_uuid, day, steps.step, min(event_time)
    FROM reached
    JOIN user_events USING (user_uuid, day)
    JOIN steps ON steps.step = reached.step + 1 AND event = event_name
    WHERE event_time > reached_at
    GROUP BY ALL
), days AS (
    SELECT day, count(*) AS entrants FROM reached WHERE step = 1 GROUP BY day
)
SELECT day, step, event, count(user_uuid) AS users, count(user_uuid) / entrants AS conversion
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM days)
JOIN steps USING (step)
LEFT JOIN reached USING (day, step)
GROUP BY day, step, event, entrants
