-- The rollups that one run per day of delivery writes, without the records that come too late.
WITH runs AS (
    SELECT delivery_time::DATE AS day,
           max(max(publish_time)) OVER (
               ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
           max(max(publish_time)) OVER () AS newest
    FROM valid_messages
    GROUP BY day
)
SELECT event, count(*) AS total, stamp AS "timestamp"
FROM valid_messages JOIN runs ON day = delivery_time::DATE
WHERE stamp + INTERVAL 121 SECOND <= newest
  AND (newest_before IS NULL OR stamp + INTERVAL 121 SECOND > newest_before)
GROUP BY ALL
