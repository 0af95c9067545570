WITH contents AS (
    SELECT file_path, count(*) AS lines, count(event) AS valid_lines,
           min(event_time) FILTER (event IS NOT NULL) AS oldest_event,
           max(event_time) FILTER (event IS NOT NULL) AS newest_event
    FROM stored_lines LEFT JOIN judged_objects USING (payload)
    GROUP BY file_path
)
SELECT file_path,
       (SELECT count(*) FROM notice_matches WHERE file_path = bucket_files.file_path) AS loads,
       coalesce(lines, 0) AS lines, coalesce(valid_lines, 0) AS valid_lines,
       coalesce(lines - valid_lines, 0) AS bad_lines, oldest_event, newest_event
FROM bucket_files LEFT JOIN contents USING (file_path)
