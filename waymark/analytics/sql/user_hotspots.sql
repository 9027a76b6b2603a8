-- Density clusters of the latest positions.
WITH RECURSIVE near AS MATERIALIZED (
    SELECT user_left AS user_id, user_right AS other FROM {user_distances} WHERE distance_km <= 1
), users AS MATERIALIZED (
    SELECT user_id, count(other) AS neighbours
    FROM {latest_positions} LEFT JOIN near USING (user_id)
    WHERE isfinite(lat) AND isfinite(lon)
    GROUP BY ALL
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM users WHERE neighbours >= 4
    UNION
    SELECT other, origin FROM reached JOIN users USING (user_id) JOIN near USING (user_id) WHERE neighbours >= 4
)
SELECT user_id, CASE WHEN neighbours >= 4 THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(origin) AS hotspot_id, neighbours
FROM users LEFT JOIN reached USING (user_id)
GROUP BY user_id, neighbours
