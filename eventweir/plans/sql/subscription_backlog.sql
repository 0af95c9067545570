WITH journeys AS (
    SELECT message_id, publish_time, date_trunc('minute', publish_time) AS came,
           date_trunc('minute', greatest(min(delivery_time), publish_time)) AS went
    FROM messages
    GROUP BY message_id, publish_time
), moments AS (
    SELECT *, unnest(generate_series(came, went, INTERVAL 1 MINUTE)) AS moment FROM journeys
)
SELECT moment + INTERVAL 59 SECOND AS "timestamp",
       count(*) FILTER (came = moment) AS published,
       count(*) FILTER (went = moment) AS delivered,
       count(*) FILTER (went > moment) AS waiting,
       min(publish_time) FILTER (went > moment) AS oldest_waiting
FROM moments
GROUP BY moment
