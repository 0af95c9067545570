-- The valid records of both sources, with the stamp of their rollup window.
SELECT *, date_trunc('minute', publish_time) + INTERVAL 59 SECOND AS stamp
FROM judged_inputs
WHERE reason IS NULL
