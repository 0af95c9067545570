SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, event, count(*) AS total
FROM (
    SELECT event, date_trunc('minute', publish_time) - to_minutes(unnest(range(5))) AS window_start
    FROM valid_messages
)
GROUP BY ALL
