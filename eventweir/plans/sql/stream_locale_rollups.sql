SELECT date_trunc('hour', publish_time) AS hour_start, event,
       if(account.user_uuid IS NULL, '(unknown)', coalesce(nullif(account.locale, ''), '(unset)'))
           AS locale,
       count(*) AS total
FROM valid_messages LEFT JOIN app_users AS account ON account.user_uuid = user_id
GROUP BY ALL
