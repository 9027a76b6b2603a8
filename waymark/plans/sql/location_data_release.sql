-- Each message gets the first level at which five users are left in its group; level 0 is withheld.
WITH points AS (
    SELECT user_id, lat_msg AS lat, lon_msg AS lon, event_time::DATE AS day, date_trunc('month', event_time)::DATE AS month,
           CASE WHEN NOT (lat_msg BETWEEN -90 AND 90 AND lon_msg BETWEEN -180 AND 180) THEN 0 END AS level
    FROM {enriched_messages}
), after_1 AS (
    SELECT * REPLACE (coalesce(level, CASE WHEN count(DISTINCT user_id) OVER (
        PARTITION BY level, day, floor(lat * 64), floor(lon * 64)) >= 5 THEN 1 END) AS level)
    FROM points
), after_2 AS (
    SELECT * REPLACE (coalesce(level, CASE WHEN count(DISTINCT user_id) OVER (
        PARTITION BY level, month, floor(lat * 64), floor(lon * 64)) >= 5 THEN 2 END) AS level)
    FROM after_1
), after_3 AS (
    SELECT * REPLACE (coalesce(level, CASE WHEN count(DISTINCT user_id) OVER (
        PARTITION BY level, month, floor(lat * 8), floor(lon * 8)) >= 5 THEN 3 END) AS level)
    FROM after_2
), after_4 AS (
    SELECT * REPLACE (coalesce(level, CASE WHEN count(DISTINCT user_id) OVER (
        PARTITION BY level, month, floor(lat * 1), floor(lon * 1)) >= 5 THEN 4 ELSE 0 END) AS level)
    FROM after_3
)
SELECT level, CASE WHEN level = 1 THEN day WHEN level > 1 THEN month END AS period_start,
       floor(lat * [64, 64, 8, 1][level])::INTEGER AS lat_cell, floor(lon * [64, 64, 8, 1][level])::INTEGER AS lon_cell,
       count(user_id) AS messages, count(DISTINCT user_id) AS users
FROM (FROM after_4 UNION ALL BY NAME SELECT 0 AS level)
GROUP BY ALL
