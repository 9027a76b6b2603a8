-- Shortest paths of up to six two-way contacts between recommended users.
WITH RECURSIVE arcs AS MATERIALIZED {contact_arcs}, pairs AS MATERIALIZED {recommended_pairs},
walks(user_left, user_right, hops) AS (
    SELECT DISTINCT user_left, user_left, 0 FROM pairs
    UNION
    SELECT user_left, dst, hops + 1 FROM walks JOIN arcs ON src = user_right WHERE two_way AND hops < 6
)
SELECT user_left, user_right, min(hops)::INT AS hops
FROM pairs LEFT JOIN walks USING (user_left, user_right)
GROUP BY ALL
