SELECT message_id, publish_time, file_path, payload
FROM notice_matches JOIN stored_lines USING (file_path)
