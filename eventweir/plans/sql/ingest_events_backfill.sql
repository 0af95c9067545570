SELECT event, count(*) AS total,
       date_trunc('minute', coalesce(event_time, publish_time)) + INTERVAL 59 SECOND AS "timestamp"
FROM valid_inputs
GROUP BY ALL
