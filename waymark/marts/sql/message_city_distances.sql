-- Every located, timed message against every city.
WITH a AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {located_messages} WHERE event_time IS NOT NULL)
SELECT message_id, user_id, event_time, a.lat AS lat_msg, a.lon AS lon_msg, city_id, city_name, timezone,
       message_to, message_text, {haversine_km} AS distance_km, row_no
FROM a, (SELECT *, lng AS lon FROM {city_dimension}) b
