-- Daily presence with the number of the user's changes of city up to the end of that day.
WITH marked AS MATERIALIZED (
    SELECT *, city_id <> lag(city_id) OVER (
                  PARTITION BY user_id ORDER BY day, last_time, city_id NULLS FIRST, city_name NULLS FIRST
              ) AS is_change
    FROM {daily_presence}
)
SELECT user_id, city_id, city_name, day,
       (SELECT count(*) FROM marked c WHERE c.is_change AND c.user_id = m.user_id AND c.day <= m.day) AS run_no
FROM marked m
