-- Per message id, the version and city that are closest to each other.
SELECT * EXCLUDE (distance_km, row_no)
FROM {message_city_distances}
QUALIFY row_number() OVER (
    PARTITION BY message_id
    ORDER BY distance_km, city_id NULLS FIRST, user_id, event_time, lat_msg, lon_msg, city_name NULLS FIRST,
             timezone, message_to NULLS FIRST, message_text NULLS FIRST
) = 1
