-- The nearest locality of every enriched message.
WITH a AS MATERIALIZED (SELECT message_id, user_id, lat_msg AS lat, lon_msg AS lon FROM {enriched_messages}),
b AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY locality_id NULLS FIRST, locality_name NULLS FIRST) AS place FROM (
        SELECT CASE WHEN regexp_full_match(id, '\s*[+-]?\d+\s*') THEN TRY_CAST(id AS BIGINT) END AS locality_id,
               city AS locality_name,
               TRY_CAST(replace(lat, ',', '.') AS DOUBLE) AS lat, TRY_CAST(replace(lng, ',', '.') AS DOUBLE) AS lon
        FROM localities
    ) WHERE isfinite(lat) AND isfinite(lon)
), best AS (
    SELECT message_id, min(struct_pack(km := {haversine_km}, place)) AS hit
    FROM a, b WHERE isfinite(a.lat) AND isfinite(a.lon) GROUP BY message_id
)
SELECT a.message_id, user_id, locality_id, locality_name, hit.km AS distance_km
FROM a LEFT JOIN best ON a.message_id IS NOT DISTINCT FROM best.message_id LEFT JOIN b ON b.place = hit.place
