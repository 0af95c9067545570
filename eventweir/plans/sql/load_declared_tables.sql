WITH verdicts AS (
    SELECT tables.schema_name, payload,
           CASE WHEN bool_or(field_type IS NULL) THEN 'unknown_field'
                WHEN bool_or(CASE field_type
                    WHEN 'STRING' THEN scalar IS NULL
                    WHEN 'INTEGER' THEN whole IS NULL
                    WHEN 'TIMESTAMP' THEN instant IS NULL
                    ELSE true END) THEN 'type_mismatch'
                ELSE 'stored' END AS outcome
    FROM (SELECT DISTINCT schema_name FROM sink_schemas) AS tables
    JOIN json_fields ON text IS NOT NULL
    LEFT JOIN sink_schemas ON sink_schemas.schema_name = tables.schema_name AND field_name = key
    GROUP BY ALL
)
SELECT schema_name, outcome, count(*) AS records
FROM valid_messages JOIN verdicts USING (payload)
GROUP BY ALL
