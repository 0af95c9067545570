SELECT file_path, event, count(*) AS total,
       date_trunc('minute', modified_at) + INTERVAL 59 SECOND AS "timestamp"
FROM stored_lines JOIN judged_objects USING (payload)
WHERE event IS NOT NULL
GROUP BY ALL
