-- Each user's first and last located event.
SELECT user_id, first_value(event_time) OVER ordered AS first_time, first_value(city_id) OVER ordered AS first_zone_id,
       event_time AS last_time, city_id AS zone_id, lat, lon,
       timezone(timezone, timezone('UTC', event_time)) AS local_time
FROM {geocode_events}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW ordered AS (PARTITION BY user_id ORDER BY event_time, lat, lon)
QUALIFY row_number() OVER ordered = count(*) OVER (PARTITION BY user_id)
