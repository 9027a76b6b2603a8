-- Enriched messages with finite coordinates, numbered per user.
SELECT user_id, message_id, event_time, city_id, lat_msg AS lat, lon_msg AS lon,
       row_number() OVER (PARTITION BY user_id ORDER BY n) AS n
FROM {numbered_messages}
WHERE isfinite(lat_msg) AND isfinite(lon_msg)
