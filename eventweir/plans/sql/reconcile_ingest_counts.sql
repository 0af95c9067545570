SELECT source, date_trunc('hour', publish_time) AS hour_start, count(*) AS inputs,
       count(reason) AS decode_rejects,
       count(event) AS valid_records,
       count(event) FILTER (refusal IS NULL) AS raw_rows,
       count(event) FILTER (refusal IS NOT NULL) AS raw_rejects,
       count(event) FILTER (row_key IS NULL) AS cell_rejects,
       sum(if(reason IS NULL AND row_key IS NOT NULL, filled_fields, 0))::BIGINT AS cell_writes
FROM judged_inputs
GROUP BY ALL
