SELECT row_key,
       max(value) FILTER (qualifier = 'Name') AS event_name,
       max(value) FILTER (qualifier = 'UserUUID') AS user_uuid,
       max(value) FILTER (qualifier = 'Timestamp') AS timestamp_text,
       coalesce(string_agg(qualifier, ',' ORDER BY qualifier)
           FILTER (qualifier NOT IN ('Name', 'UserUUID', 'Timestamp')), '') AS other_qualifiers,
       count(*) AS cells, sum(versions)::BIGINT AS versions, max(written_at) AS last_written
FROM stored_cells
WHERE family = 'events'
GROUP BY row_key
