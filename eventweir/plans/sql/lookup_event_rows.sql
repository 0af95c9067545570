SELECT row_key, family, qualifier, value, written_at
FROM (
    SELECT DISTINCT row_key
    FROM dead_letter_history JOIN judged_objects ON payload = failed_data
    WHERE event IS NOT NULL AND row_key IS NOT NULL
)
LEFT JOIN stored_cells USING (row_key)
