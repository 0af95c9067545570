-- The winning write of both sources to each cell.
SELECT row_key, 'events' AS family, key AS qualifier,
       last(text ORDER BY publish_time, message_id, payload) AS value
FROM valid_inputs JOIN json_fields USING (payload)
WHERE row_key IS NOT NULL AND text IS NOT NULL
GROUP BY ALL
