-- Every located, timed message with its nearest city.
SELECT * EXCLUDE (distance_km, row_no)
FROM {message_city_distances}
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance_km, city_id NULLS FIRST, city_name NULLS FIRST) = 1
