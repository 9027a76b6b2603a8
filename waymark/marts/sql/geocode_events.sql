-- Every event with finite coordinates at its nearest city and the nearest one with another id.
WITH a AS MATERIALIZED (
    SELECT event_type, user_id, message_id, event_time, lat, lon, row_number() OVER () AS row_no
    FROM {typed_events} WHERE isfinite(lat) AND isfinite(lon)
), ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY row_no ORDER BY km, city_id NULLS FIRST, city_name NULLS FIRST) AS place
    FROM (SELECT row_no, city_id, city_name, timezone, {haversine_km} AS km
          FROM a, (SELECT *, lng AS lon FROM {city_dimension}) b)
)
SELECT a.* EXCLUDE (row_no), best.city_id, best.timezone, best.km AS distance_km,
       other.city_id AS second_city_id, other.km AS second_km
FROM a
JOIN ranked best ON best.row_no = a.row_no AND best.place = 1
LEFT JOIN ranked other ON other.row_no = a.row_no AND other.city_id IS DISTINCT FROM best.city_id
QUALIFY row_number() OVER (PARTITION BY a.row_no ORDER BY other.place) = 1
