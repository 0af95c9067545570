SELECT event_tag, event_name, event_uuid, user_uuid, event_time, 'stored' AS origin
FROM raw_history
UNION ALL
SELECT event_tag, event, event_uuid, user_uuid, event_time, 'inserted'
FROM valid_messages ANTI JOIN raw_history USING (event_uuid)
WHERE refusal IS NULL AND event_uuid <> ''
QUALIFY row_number() OVER (PARTITION BY event_uuid ORDER BY publish_time, message_id, payload) = 1
