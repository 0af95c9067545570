SELECT failed_at::DATE AS day,
       CASE WHEN letter.is_wrapper THEN 'decode'
            WHEN letter.event IS NOT NULL THEN 'raw'
            WHEN letter.has_total THEN 'rollup'
            ELSE 'unknown' END AS stage,
       CASE WHEN letter.is_wrapper AND content.payload IS NULL THEN 'malformed_json'
            WHEN letter.is_wrapper AND NOT content.has_name THEN 'missing_key'
            WHEN letter.is_wrapper AND content.event IS NULL THEN 'invalid_key'
            WHEN letter.event IS NOT NULL THEN coalesce(letter.refusal, 'none')
            ELSE 'none' END AS reason,
       count(*) AS letters, min(failed_at) AS first_failed, max(failed_at) AS last_failed
FROM dead_letter_history
LEFT JOIN judged_objects AS letter ON letter.payload = failed_data
LEFT JOIN judged_objects AS content ON content.payload = letter.wrapped
GROUP BY ALL
