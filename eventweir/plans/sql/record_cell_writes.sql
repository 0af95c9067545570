SELECT message_id, publish_time, row_key, 'events' AS family, key AS qualifier, text AS value
FROM valid_messages JOIN json_fields USING (payload)
WHERE row_key IS NOT NULL AND text IS NOT NULL
