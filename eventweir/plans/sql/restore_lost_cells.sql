WITH offers AS (
    SELECT event_uuid AS row_key, 'events' AS family, event_time,
           unnest(['UUID', 'Name', 'UserUUID', 'event', 'Timestamp']) AS qualifier,
           unnest([
               event_uuid, event_name, user_uuid, event_tag,
               rtrim(rtrim((epoch_us(event_time) * 0.000001)::VARCHAR, '0'), '.')
           ]) AS value
    FROM raw_history
    WHERE event_uuid <> ''
)
SELECT row_key, family, qualifier, value, 'stored' AS origin FROM stored_cells
UNION ALL
SELECT row_key, family, qualifier, last(value ORDER BY event_time NULLS FIRST, value), 'restored'
FROM offers ANTI JOIN stored_cells USING (row_key, family, qualifier)
WHERE value IS NOT NULL
GROUP BY row_key, family, qualifier
