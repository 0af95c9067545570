-- What each branch of the ingestion makes of a JSON object.
WITH flagged AS (
    SELECT *,
           text IS NOT NULL
               AND key NOT IN ('event', 'Name', 'UUID', 'UserUUID', 'Timestamp') AS is_unknown,
           text IS NOT NULL
               AND CASE key WHEN 'Timestamp' THEN instant IS NULL ELSE scalar IS NULL END AS misfits
    FROM json_objects LEFT JOIN json_fields USING (payload)
)
SELECT payload,
       max(string) FILTER (key = 'Name') AS event,
       count(*) FILTER (key = 'Name') > 0 AS has_name,
       count(*) FILTER (key = 'total') > 0 AS has_total,
       nullif(max(string) FILTER (key = 'UUID'), '') AS event_id,
       max(string) FILTER (key = 'UserUUID') AS user_id,
       max(scalar) FILTER (key = 'event') AS event_tag,
       max(scalar) FILTER (key = 'UUID') AS event_uuid,
       max(scalar) FILTER (key = 'UserUUID') AS user_uuid,
       max(instant) FILTER (key = 'Timestamp') AS event_time,
       CASE WHEN bool_or(is_unknown) THEN 'unknown_field'
            WHEN bool_or(misfits) THEN 'type_mismatch' END AS refusal,
       coalesce(min(key) FILTER (is_unknown), min(key) FILTER (misfits)) AS field,
       nullif(arg_max(coalesce(string, ''), key)
           FILTER (lower(key) = 'uuid' AND text IS NOT NULL), '') AS row_key,
       count(text) AS filled_fields,
       count(*) = 1 AND bool_or(key = 'json' AND type IN ('VARCHAR', 'NULL')) AS is_wrapper,
       CASE WHEN count(*) = 1 THEN max(string) FILTER (key = 'json') END AS wrapped
FROM flagged
GROUP BY payload
