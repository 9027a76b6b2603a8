-- Distinct users per zone over the last 1, 7 and 28 days.
WITH active AS MATERIALIZED (
    SELECT DISTINCT zone_id, user_id, event_time::DATE AS day FROM {activity_log} WHERE zone_id IS NOT NULL
)
SELECT d.zone_id, d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT zone_id, day FROM active) d
JOIN active a ON a.zone_id = d.zone_id AND a.day BETWEEN d.day - 27 AND d.day
GROUP BY 1, 2
