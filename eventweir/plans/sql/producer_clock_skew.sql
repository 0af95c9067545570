SELECT user_id AS user_uuid, len(lags) AS records, lags[1] AS min_lag,
       lags[(len(lags) + 1) // 2] AS median_lag, lags[(95 * len(lags) + 99) // 100] AS p95_lag,
       lags[-1] AS max_lag
FROM (
    SELECT user_id,
           list_sort(list((floor(epoch(publish_time)) - floor(epoch(event_time)))::BIGINT)) AS lags
    FROM valid_messages
    WHERE user_id <> '' AND event_time IS NOT NULL
    GROUP BY user_id
)
