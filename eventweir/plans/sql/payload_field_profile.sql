WITH RECURSIVE nodes(payload, path, type, value) AS (
    SELECT payload, '', 'OBJECT', object::JSON FROM json_objects
    UNION ALL
    SELECT payload, nodes.path || '/' || if(nodes.type = 'ARRAY', '*', child.key),
           child.type, child.value
    FROM nodes, LATERAL (
        SELECT * FROM json_each(nodes.value) QUALIFY id = max(id) OVER (PARTITION BY key)
    ) AS child
    WHERE nodes.type IN ('OBJECT', 'ARRAY')
), per_payload AS (
    SELECT payload, path, count(*) AS occurrences,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type
    FROM nodes
    WHERE path <> ''
    GROUP BY ALL
)
SELECT path, json_type, sum(occurrences)::BIGINT AS occurrences, count(*) AS records,
       min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM messages JOIN per_payload USING (payload)
GROUP BY ALL
