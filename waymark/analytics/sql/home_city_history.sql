-- Homes, each from the 27th active day of its stay until the next takes effect.
WITH qualified AS (
    SELECT user_id, city_id, list(day ORDER BY day)[27] AS valid_from
    FROM {stay_days}
    WHERE city_id IS NOT NULL
    GROUP BY user_id, run_no, city_id, city_name
    HAVING count(*) >= 27
), moves AS (
    SELECT * FROM (SELECT user_id, valid_from, min(city_id) AS home_city_id FROM qualified GROUP BY ALL)
    QUALIFY home_city_id IS DISTINCT FROM lag(home_city_id) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, home_city_id
FROM moves
