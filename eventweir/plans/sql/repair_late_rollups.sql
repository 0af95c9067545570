SELECT event, "timestamp", sent.total - coalesce(daily_rollups.total, 0) AS late, sent.total
FROM (
    SELECT event, stamp AS "timestamp", count(*) AS total FROM valid_messages GROUP BY ALL
) AS sent
LEFT JOIN daily_rollups USING (event, "timestamp")
WHERE late > 0
  AND "timestamp" + INTERVAL 121 SECOND <= (SELECT max(publish_time) FROM valid_messages)
