SELECT event, count(*) AS total, stamp AS "timestamp",
       stamp + INTERVAL 121 SECOND > (SELECT max(publish_time) FROM valid_messages) AS drained
FROM valid_messages
GROUP BY event, stamp
