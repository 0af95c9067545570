SELECT event_time::DATE AS day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(DISTINCT event_uuid) AS event_uuids,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM (SELECT *, count(*) AS copies FROM raw_history GROUP BY ALL)
GROUP BY day
