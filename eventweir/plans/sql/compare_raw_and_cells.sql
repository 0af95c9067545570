WITH raw AS (
    SELECT event_uuid, count(*) AS raw_rows, list(event_name) AS names, list(user_uuid) AS users
    FROM raw_history WHERE event_uuid <> '' GROUP BY event_uuid
), keyed AS (
    SELECT row_key AS event_uuid, count(*) AS cells,
           max(value) FILTER (qualifier = 'Name') AS name_cell,
           max(value) FILTER (qualifier = 'UserUUID') AS user_cell
    FROM stored_cells WHERE family = 'events' GROUP BY row_key
)
SELECT event_uuid, coalesce(raw.raw_rows, 0) AS raw_rows, coalesce(keyed.cells, 0) AS cells,
       CASE WHEN keyed.cells IS NULL THEN 'raw_only'
            WHEN raw.raw_rows IS NULL THEN 'cells_only'
            WHEN (name_cell IS NULL OR list_contains(names, name_cell))
             AND (user_cell IS NULL OR list_contains(users, user_cell)) THEN 'agree'
            ELSE 'differ' END AS status
FROM raw FULL JOIN keyed USING (event_uuid)
