-- One row per input and stage at which it fails.
SELECT source, publish_time, 'decode' AS stage, reason, payload, event
FROM judged_inputs WHERE reason IS NOT NULL
UNION ALL
SELECT source, publish_time, 'raw', refusal, NULL, event
FROM valid_inputs WHERE refusal IS NOT NULL
UNION ALL
SELECT source, publish_time, 'cells', 'invalid_row_key', NULL, event
FROM valid_inputs WHERE row_key IS NULL
