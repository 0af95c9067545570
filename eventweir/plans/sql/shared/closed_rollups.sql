-- Counts of both sources in the minutes that ended two minutes before the newest record.
SELECT event, count(*) AS total, stamp AS "timestamp"
FROM valid_inputs
WHERE stamp + INTERVAL 121 SECOND <= (SELECT max(publish_time) FROM valid_inputs)
GROUP BY ALL
