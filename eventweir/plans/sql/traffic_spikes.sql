SELECT event, stamp AS "timestamp", total, earlier / 60 AS baseline
FROM (
    SELECT event, stamp, count(*) AS total,
           coalesce(sum(count(*)) OVER (
               PARTITION BY event ORDER BY stamp
               RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
           ), 0) AS earlier
    FROM valid_messages
    GROUP BY event, stamp
)
WHERE total >= 5 AND total * 60 > earlier * 5
  AND stamp >= (SELECT min(stamp) FROM valid_messages) + INTERVAL 60 MINUTE
