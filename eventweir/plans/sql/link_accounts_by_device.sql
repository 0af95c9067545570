WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, device ->> '$' AS device_id
    FROM valid_messages
    JOIN (SELECT payload, object -> '$.Metadata.device.id' AS device FROM json_objects)
        USING (payload)
    WHERE user_id <> '' AND json_type(device) = 'VARCHAR' AND device_id <> ''
), reach(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT far.user_id, other
    FROM reach
    JOIN links AS near USING (user_id)
    JOIN links AS far ON far.device_id = near.device_id AND far.user_id > other
), members AS (
    SELECT user_id, min(other) AS group_id FROM reach GROUP BY user_id
), sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users,
           count(DISTINCT device_id) AS group_devices
    FROM members JOIN links USING (user_id)
    GROUP BY group_id
)
SELECT user_id AS user_uuid, group_id, group_users, group_devices
FROM members JOIN sizes USING (group_id)
