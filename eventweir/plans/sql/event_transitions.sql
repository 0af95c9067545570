SELECT earlier.event_name AS from_event, later.event_name AS to_event, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS probability,
       avg(epoch_us(later.event_time) - epoch_us(earlier.event_time)) / 1e6 AS mean_seconds
FROM user_events AS earlier
JOIN user_events AS later
  ON later.user_uuid = earlier.user_uuid AND later.number = earlier.number + 1
WHERE later.event_time <= earlier.event_time + INTERVAL 30 MINUTE
GROUP BY from_event, to_event
