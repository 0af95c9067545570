-- Distinct raw rows with a name, a time and a user, numbered in each user's order.
SELECT *, event_time::DATE AS day,
       row_number() OVER (
           PARTITION BY user_uuid ORDER BY event_time, event_uuid NULLS FIRST, event_name) AS number
FROM (SELECT DISTINCT * FROM raw_history)
WHERE event_name IS NOT NULL AND event_time IS NOT NULL AND user_uuid <> ''
