WITH gaps AS (
    SELECT publisher, publish_time AS silent_until,
           lag(publish_time) OVER (PARTITION BY publisher ORDER BY publish_time) AS silent_from
    FROM messages
    QUALIFY silent_until > silent_from + INTERVAL 10 MINUTE
)
SELECT publisher, silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       count(DISTINCT message_id) AS backlog
FROM gaps JOIN messages USING (publisher)
WHERE publish_time >= silent_until AND publish_time < silent_until + INTERVAL 1 MINUTE
GROUP BY ALL
