SELECT event, "timestamp", sum(stored)::BIGINT AS stored_total, sum(line)::BIGINT AS added,
       sum(stored + line)::BIGINT AS total
FROM (
    SELECT event_name AS event, window_stamp AS "timestamp", total AS stored, 0 AS line
    FROM rollup_history
    UNION ALL
    SELECT event, date_trunc('minute', event_time) + INTERVAL 59 SECOND, 0, 1
    FROM stored_lines JOIN judged_objects USING (payload)
    WHERE event IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ALL
