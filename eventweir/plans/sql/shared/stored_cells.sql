-- The current value of each stored cell.
SELECT row_key, cell_family AS family, qualifier, arg_max(cell_value, written_at) AS value,
       count(*) AS versions, max(written_at) AS written_at
FROM cell_history
GROUP BY ALL
