SELECT day, count(*) AS events, count(DISTINCT user_uuid) AS active_users,
       count(*) FILTER (number = 1) AS new_users,
       (SELECT count(DISTINCT user_uuid) FROM user_events AS recent
        WHERE recent.day BETWEEN today.day - 6 AND today.day) AS weekly_users
FROM user_events AS today
GROUP BY day
