-- Pairs of messages within one kilometre and ten minutes, per pair of users.
WITH points AS MATERIALIZED {message_points}
SELECT user_left, user_right, count(*) AS encounters, count(DISTINCT met_at::DATE) AS days,
       min(met_at) AS first_time, max(met_at) AS last_time
FROM (
    SELECT a.user_id AS user_left, b.user_id AS user_right, least(a.event_time, b.event_time) AS met_at
    FROM points a
    JOIN points b ON b.event_time BETWEEN a.event_time - INTERVAL 600 SECOND AND a.event_time + INTERVAL 600 SECOND
    WHERE CASE WHEN a.user_id < b.user_id THEN {haversine_km} <= 1 END
)
GROUP BY ALL
