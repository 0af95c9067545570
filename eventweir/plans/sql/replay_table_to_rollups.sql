SELECT event_type AS event, count(*) AS total,
       date_trunc('minute', ts::TIMESTAMPTZ) + INTERVAL 59 SECOND AS "timestamp"
FROM events
WHERE ts IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL
