WITH activity AS (
    SELECT user_id AS user_uuid,
           max(publish_time) FILTER (event = 'sign_in') AS login,
           max(publish_time) AS seen,
           count(DISTINCT event_id) FILTER (event = 'track_like') AS new_likes
    FROM valid_messages WHERE user_id <> '' GROUP BY user_id
)
SELECT user_uuid, greatest(last_login_at, login) AS last_login_at,
       greatest(updated_at, seen) AS updated_at,
       coalesce(likes, 0) + coalesce(new_likes, 0) AS likes,
       CASE WHEN app_users.user_uuid IS NULL THEN 'inserted'
            WHEN seen IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM app_users FULL JOIN activity USING (user_uuid)
