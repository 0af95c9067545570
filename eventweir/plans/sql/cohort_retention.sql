WITH members AS (
    SELECT user_uuid, date_trunc('week', created_at)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM app_users
)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT user_uuid) AS active_users, active_users / cohort_size AS retention
FROM user_events JOIN members USING (user_uuid)
WHERE day >= cohort_week
GROUP BY cohort_week, weeks_since, cohort_size
