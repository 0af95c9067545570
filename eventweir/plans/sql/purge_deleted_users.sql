WITH holdings AS (
    SELECT user_uuid AS holder, 1 AS raw_rows, 0 AS row_keys, 0 AS versions, false AS known
    FROM raw_history
    UNION ALL
    SELECT max(value) FILTER (family = 'events' AND qualifier = 'UserUUID'),
           0, 1, sum(versions), false
    FROM stored_cells GROUP BY row_key
    UNION ALL
    SELECT user_uuid, 0, 0, 0, true FROM app_users
)
SELECT translate(holder, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS user_uuid,
       sum(raw_rows)::BIGINT AS raw_rows, sum(row_keys)::BIGINT AS row_keys,
       sum(versions)::BIGINT AS cell_versions
FROM holdings
WHERE holder <> ''
GROUP BY user_uuid
HAVING NOT bool_or(known)
