SELECT event_name AS event,
       row_number() OVER (PARTITION BY event_name ORDER BY count(*) DESC, user_uuid)::INT AS place,
       user_uuid, username, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY event_name) AS share
FROM user_events LEFT JOIN app_users USING (user_uuid)
GROUP BY event_name, user_uuid, username
QUALIFY place <= 10
