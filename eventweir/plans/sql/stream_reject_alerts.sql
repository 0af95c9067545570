WITH counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, publish_time) AS window_start,
           coalesce(publisher, '(unknown)') AS sender, count(*) AS sent, count(reason) AS bad
    FROM judged_inputs
    WHERE source = 'live'
    GROUP BY ALL
)
SELECT window_start, sum(sent)::BIGINT AS inputs, sum(bad)::BIGINT AS rejects,
       rejects / inputs AS reject_share, first(sender ORDER BY bad DESC, sender) AS worst_publisher
FROM counts
GROUP BY window_start
HAVING rejects >= 3 AND rejects * 10 > inputs
