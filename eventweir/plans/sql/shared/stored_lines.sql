-- Every line of every uploaded file.
SELECT file_path, modified_at,
       unnest(CASE WHEN parts[-1] = '' THEN parts[:-2] ELSE parts END) AS payload
FROM (SELECT *, regexp_split_to_array(file_text, '\r\n|\r|\n') AS parts FROM bucket_files)
