WITH marked AS (
    SELECT *, cell_value IS DISTINCT FROM lag(cell_value) OVER (
        PARTITION BY row_key, cell_family, qualifier ORDER BY written_at) AS changes
    FROM cell_history
), numbered AS (
    SELECT *, count(*) FILTER (changes) OVER (
        PARTITION BY row_key, cell_family, qualifier ORDER BY written_at) AS revision
    FROM marked
)
SELECT row_key, cell_family AS family, qualifier, revision, cell_value AS value,
       min(written_at) AS valid_from,
       lead(min(written_at)) OVER (
           PARTITION BY row_key, cell_family, qualifier ORDER BY revision) AS valid_to,
       count(*) AS writes
FROM numbered
GROUP BY row_key, cell_family, qualifier, revision, cell_value
