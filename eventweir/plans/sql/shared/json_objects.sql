-- The JSON object that a text begins with: its shortest start that is strict JSON.
WITH RECURSIVE letter_texts(payload) AS (
    SELECT failed_data FROM dead_letter_history
    UNION
    SELECT CASE WHEN json_valid(payload) THEN payload ->> '$.json' END FROM letter_texts
), texts AS (
    SELECT payload FROM messages
    UNION SELECT payload FROM stored_lines
    UNION SELECT payload FROM letter_texts
), starts AS (
    SELECT payload, array_to_string(parts[:unnest(range(1, len(parts)))], '}') || '}' AS start
    FROM (SELECT payload, string_split(payload, '}') AS parts FROM texts)
)
SELECT payload, min(start) AS object
FROM starts
WHERE json_valid(start)
  AND NOT regexp_matches(
      regexp_replace(start, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
GROUP BY payload
