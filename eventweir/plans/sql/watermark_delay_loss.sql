WITH arrivals AS (
    SELECT event, stamp,
           epoch(max(publish_time) OVER (
               ORDER BY epoch_us(delivery_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) - epoch(stamp) - 1 AS overdue
    FROM valid_messages
)
SELECT delay_seconds, count(event) AS records,
       count(*) FILTER (overdue >= delay_seconds) AS late_records,
       count(DISTINCT (event, stamp)) FILTER (overdue >= delay_seconds) AS damaged_rollups,
       late_records / nullif(records, 0) AS late_share
FROM (VALUES (0), (120), (600), (3600), (21600)) AS delays(delay_seconds)
LEFT JOIN arrivals ON true
GROUP BY delay_seconds
