WITH records AS (
    SELECT 'live' AS topic, message_id, publish_time FROM messages
    UNION ALL
    SELECT 'notices', message_id, publish_time FROM file_notices
), positions AS (
    SELECT topic, (message_id & 63)::INTEGER AS partition_id, count(*) AS next_offset,
           date_trunc('millisecond', max(publish_time)) AS last_time
    FROM records
    GROUP BY ALL
), volumes AS (
    SELECT CASE source WHEN 'live' THEN 'live' ELSE 'notices' END AS topic,
           (message_id & 63)::INTEGER AS partition_id, count(*) AS lines,
           sum(strlen(payload))::BIGINT AS bytes, count(*) FILTER (reason IS NULL) AS valid
    FROM judged_inputs
    GROUP BY ALL
)
SELECT topic, partition_id, next_offset, last_time, coalesce(lines, 0) AS inputs,
       coalesce(bytes, 0) AS input_bytes, coalesce(valid, 0) AS valid_records
FROM positions LEFT JOIN volumes USING (topic, partition_id)
