-- Each zone's monthly writers by their home city.
WITH writers AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id, month_start, home_city_id) AS alike
    FROM (SELECT DISTINCT city_id AS zone_id, date_trunc('month', event_time)::DATE AS month_start, user_id
          FROM {enriched_messages} WHERE city_id IS NOT NULL)
    LEFT JOIN {home_city} USING (user_id)
)
SELECT zone_id, month_start, count(*) FILTER (home_city_id = zone_id) AS residents,
       count(*) FILTER (home_city_id <> zone_id) AS visitors, count(*) FILTER (home_city_id IS NULL) AS without_home,
       first(home_city_id ORDER BY alike DESC, home_city_id) FILTER (home_city_id <> zone_id) AS top_origin_id
FROM writers
GROUP BY 1, 2
