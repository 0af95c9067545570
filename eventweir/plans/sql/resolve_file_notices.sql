WITH notices AS (
    SELECT message_id, count(*) AS deliveries, attributes['eventType'] AS kind,
           attributes['bucketId'] || '/' || attributes['objectId'] AS target
    FROM file_notices
    GROUP BY ALL
)
SELECT message_id, deliveries, target,
       CASE WHEN kind IS DISTINCT FROM 'OBJECT_FINALIZE' THEN 'ignored'
            WHEN target IS NULL THEN 'incomplete'
            WHEN count(file_path) = 0 THEN 'unmatched'
            ELSE 'matched' END AS status,
       count(file_path) AS file_count,
       coalesce(sum(bytes), 0)::BIGINT AS text_bytes
FROM notices LEFT JOIN (SELECT DISTINCT * FROM notice_matches) USING (message_id)
GROUP BY message_id, deliveries, target, kind
