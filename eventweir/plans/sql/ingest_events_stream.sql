SELECT 'raw' AS output, event AS label, count(*) AS row_count, NULL::BIGINT AS total_sum
FROM valid_inputs WHERE refusal IS NULL GROUP BY event
UNION ALL
SELECT 'cells', qualifier, count(*), NULL FROM written_cells GROUP BY qualifier
UNION ALL
SELECT 'rollups', event, count(*), sum(total)::BIGINT FROM closed_rollups GROUP BY event
UNION ALL
SELECT 'dead_letters', stage || ':' || reason, count(*), NULL FROM rejections GROUP BY stage, reason
