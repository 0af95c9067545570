SELECT event_id AS event_uuid, event AS event_name, user_id AS user_uuid, source, publish_time
FROM valid_inputs
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY publish_time, source DESC, message_id, payload) = 1
