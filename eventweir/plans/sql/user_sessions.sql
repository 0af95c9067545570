WITH marked AS (
    SELECT *, coalesce(event_time > INTERVAL 30 MINUTE + lag(event_time) OVER (
        PARTITION BY user_uuid ORDER BY number), true) AS starts
    FROM user_events
), numbered AS (
    SELECT *,
           count(*) FILTER (starts) OVER (PARTITION BY user_uuid ORDER BY number) AS session_number
    FROM marked
)
SELECT user_uuid, session_number, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS events, count(DISTINCT event_name) AS distinct_names,
       arg_min(event_name, number) AS first_event, arg_max(event_name, number) AS last_event
FROM numbered
GROUP BY ALL
