-- One row per notice of a finished upload and file that it names.
SELECT message_id, publish_time, file_path, strlen(file_text) AS bytes
FROM file_notices
JOIN bucket_files ON regexp_full_match(
    file_path,
    replace(regexp_escape(attributes['bucketId'] || '/' || attributes['objectId']), '\*', '[^/]*'))
WHERE attributes['eventType'] = 'OBJECT_FINALIZE'
