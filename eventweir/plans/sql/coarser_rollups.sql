WITH minutes AS (
    SELECT date_trunc('minute', publish_time) AS minute_start, event, count(*) AS records
    FROM valid_messages
    GROUP BY GROUPING SETS ((minute_start, event), (minute_start))
)
SELECT grain, date_trunc(grain, minute_start) AS period_start, event,
       sum(records)::BIGINT AS total, count(*) AS active_minutes, max(records) AS peak_total,
       first(minute_start ORDER BY records DESC, minute_start) AS peak_minute
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM minutes)
GROUP BY ALL
