-- Active users per cohort and month since registration.
WITH activity AS MATERIALIZED (SELECT *, date_trunc('month', event_time)::DATE AS month FROM {activity_log}),
cohorts AS (
    SELECT user_id, zone_id, month AS cohort_month, count(*) OVER (PARTITION BY zone_id, month) AS cohort_users
    FROM activity WHERE event_type = 'registration'
)
SELECT c.zone_id, cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_users, count(DISTINCT user_id) / cohort_users AS retention
FROM cohorts c JOIN activity USING (user_id)
WHERE month >= cohort_month
GROUP BY 1, 2, 3, 5
