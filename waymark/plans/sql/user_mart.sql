-- Current city, travel history and home city of every user.
SELECT user_id, act_city, act_city_name, local_time, travel_count, travel_array, home_city_id, home_city_name
FROM {current_city} JOIN {travel_history} USING (user_id) LEFT JOIN {home_city} USING (user_id)
