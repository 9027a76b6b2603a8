-- Every two users with finite latest positions, in both orders.
WITH positions AS MATERIALIZED (SELECT * FROM {latest_positions} WHERE isfinite(lat) AND isfinite(lon))
SELECT a.user_id AS user_left, b.user_id AS user_right, a.zone_id AS zone_left, b.zone_id AS zone_right,
       {haversine_km} AS distance_km
FROM positions a JOIN positions b ON a.user_id <> b.user_id
