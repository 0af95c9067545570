SELECT row_key, family, qualifier, coalesce(written_cells.value, stored_cells.value) AS value
FROM written_cells FULL JOIN stored_cells USING (row_key, family, qualifier)
