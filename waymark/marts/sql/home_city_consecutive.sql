-- The latest piece of a stay with at least 27 calendar days in a row.
SELECT user_id, city_id AS home_city_id, city_name AS home_city_name,
       min(day) AS start_day, max(day) AS end_day, count(*) AS days
FROM (SELECT *, day - row_number() OVER (PARTITION BY user_id, run_no, city_id, city_name ORDER BY day)::INT AS piece
      FROM {stay_days})
GROUP BY user_id, run_no, city_id, city_name, piece
HAVING count(*) >= 27
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY max(day) DESC, city_id NULLS FIRST, city_name NULLS FIRST) = 1
