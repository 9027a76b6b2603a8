-- Where the enriched messages move under the next edition of the city list.
WITH moved AS (
    SELECT a.user_id, a.city_id AS old_city_id, b.city_id AS new_city_id,
           a.timezone IS DISTINCT FROM b.timezone AS other_timezone
    FROM (SELECT *, lat_msg AS lat, lon_msg AS lon FROM {enriched_messages}) a
    LEFT JOIN (SELECT *, lng AS lon FROM {city_file_load}) b ON true
    QUALIFY row_number() OVER (
        PARTITION BY a.message_id ORDER BY {haversine_km}, b.city_id NULLS FIRST, b.city_name NULLS FIRST
    ) = 1
)
SELECT old_city_id, new_city_id, count(*) AS messages, count(DISTINCT user_id) AS users,
       count(*) FILTER (other_timezone) AS timezone_changes
FROM moved
GROUP BY ALL
