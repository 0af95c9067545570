SELECT event_tag, event AS event_name, event_uuid, user_uuid, event_time
FROM stored_lines
ANTI JOIN notice_matches USING (file_path)
JOIN judged_objects USING (payload)
WHERE event IS NOT NULL AND refusal IS NULL AND contains(file_path, '/')
