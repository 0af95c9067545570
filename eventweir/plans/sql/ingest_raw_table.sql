SELECT event_tag, event AS event_name, event_uuid, user_uuid, event_time
FROM valid_inputs
WHERE refusal IS NULL
