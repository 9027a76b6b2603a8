-- Runs of active days in one city.
SELECT user_id, run_no, city_id, city_name, count(*) AS active_days, min(day) AS start_day, max(day) AS end_day
FROM {stay_days}
GROUP BY ALL
