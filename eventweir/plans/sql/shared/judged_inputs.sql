-- Live messages and the lines of announced files, each with its verdicts.
SELECT *,
       CASE WHEN has_name IS NULL THEN 'malformed_json'
            WHEN NOT has_name THEN 'missing_key'
            WHEN event IS NULL THEN 'invalid_key' END AS reason
FROM (
    SELECT 'live' AS source, * FROM messages
    UNION ALL BY NAME
    SELECT 'file' AS source, message_id, publish_time, payload
    FROM notice_matches JOIN stored_lines USING (file_path)
)
LEFT JOIN judged_objects USING (payload)
