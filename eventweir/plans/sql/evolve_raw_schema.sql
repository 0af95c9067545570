SELECT key AS field_name,
       CASE WHEN count(whole) = count(*) THEN 'INTEGER'
            WHEN count(instant) FILTER (type = 'VARCHAR') = count(*) THEN 'TIMESTAMP'
            WHEN count(scalar) = count(*) THEN 'STRING'
            ELSE 'JSON' END AS field_type,
       count(*) AS records,
       min(publish_time) AS first_seen,
       count(*) OVER (PARTITION BY folded) = 1
           AND folded NOT IN ('event', 'name', 'uuid', 'useruuid', 'timestamp') AS added
FROM valid_messages
JOIN (
    SELECT *, translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM json_fields
) USING (payload)
WHERE text IS NOT NULL AND key NOT IN ('event', 'Name', 'UUID', 'UserUUID', 'Timestamp')
GROUP BY key, folded
