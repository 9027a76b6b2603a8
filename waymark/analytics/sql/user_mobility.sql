-- Path length, longest hop and radius of gyration.
WITH points AS MATERIALIZED {message_points}, hops AS (
    SELECT b.*, CASE WHEN b.n = 1 THEN 0 ELSE {haversine_km} END AS km
    FROM points b LEFT JOIN points a ON a.user_id = b.user_id AND a.n + 1 = b.n
)
SELECT user_id, count(*) AS points, count(DISTINCT city_id) AS cities, sum(km) AS path_km, max(km) AS max_hop_km,
       CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN 0
            ELSE 6371 * sqrt(var_pop(cos(radians(lat)) * cos(radians(lon)))
                             + var_pop(cos(radians(lat)) * sin(radians(lon)))
                             + var_pop(sin(radians(lat)))) END AS gyration_km
FROM hops
GROUP BY user_id
