-- The stay of at least 27 active days that ended last.
SELECT user_id, city_id AS home_city_id, city_name AS home_city_name, start_day, end_day, active_days AS days
FROM {city_stays}
WHERE active_days >= 27
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY end_day DESC, city_id NULLS FIRST, city_name NULLS FIRST) = 1
