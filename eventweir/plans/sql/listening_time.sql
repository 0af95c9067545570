WITH plays AS (
    SELECT *, lead(event_name) OVER later AS ended_by,
           epoch_us(lead(event_time) OVER later) - epoch_us(event_time) AS micros
    FROM user_events
    WHERE event_name IN ('track_start', 'track_pause', 'track_stop', 'track_skip', 'sign_out')
    WINDOW later AS (PARTITION BY user_uuid ORDER BY number)
    QUALIFY event_name = 'track_start'
)
SELECT user_uuid, day, count(*) AS plays,
       count(*) FILTER (micros <= 1800e6) AS ended_plays,
       count(*) FILTER (micros <= 1800e6 AND ended_by = 'track_skip') AS skipped_plays,
       sum(if(micros <= 1800e6, micros, 0)) / 1e6 AS listened_seconds
FROM plays
GROUP BY ALL
