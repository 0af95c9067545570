-- The top-level fields of each JSON object, with their values as each column type.
WITH winners AS (
    SELECT payload, field.key, field.type,
           CASE field.type
               WHEN 'NULL' THEN NULL
               WHEN 'VARCHAR' THEN field.value ->> '$'
               ELSE regexp_replace(
                   json_normalize(field.value), '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g')
           END AS text,
           field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number
    FROM json_objects, json_each(object) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY payload, field.key)
), timed AS (
    SELECT *,
           CASE
               WHEN is_number THEN floor(try_cast(text AS DECIMAL(26, 12)) * 1000000)
               WHEN regexp_full_match(
                   text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                   THEN epoch_us(try_cast(text AS TIMESTAMPTZ))
           END AS micros
    FROM winners
)
SELECT payload, key, type, text,
       CASE WHEN type = 'VARCHAR' THEN text END AS string,
       CASE WHEN type NOT IN ('OBJECT', 'ARRAY') THEN text END AS scalar,
       CASE WHEN is_number AND NOT contains(text, '.') THEN try_cast(text AS BIGINT) END AS whole,
       CASE WHEN micros BETWEEN -62135596800000000 AND 253402300799999999
           THEN make_timestamptz(micros::BIGINT) END AS instant
FROM timed
