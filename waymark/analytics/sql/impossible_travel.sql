-- Hops of more than 100 km at more than 1000 km/h.
WITH points AS MATERIALIZED {message_points}
SELECT * FROM (
    SELECT b.user_id, b.message_id, a.message_id AS previous_message_id, b.event_time, {haversine_km} AS distance_km,
           date_diff('second', a.event_time, b.event_time) AS seconds
    FROM points a JOIN points b ON a.user_id = b.user_id AND a.n + 1 = b.n
)
WHERE distance_km > 100 AND (seconds = 0 OR distance_km / (seconds / 3600) > 1000)
