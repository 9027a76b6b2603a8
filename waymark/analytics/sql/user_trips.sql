-- Runs of messages away from home, told apart by the number of home messages before them.
WITH trail AS MATERIALIZED (
    SELECT *, count(*) FILTER (city_id = home_city_id) OVER (PARTITION BY user_id ORDER BY n) AS homes
    FROM {numbered_messages} JOIN {home_city} USING (user_id)
    WHERE city_id IS NOT NULL AND home_city_id IS NOT NULL
), trips AS (
    SELECT user_id, home_city_id, homes, min(event_time) AS started_at, max(event_time) AS ended_at,
           count(*) AS messages, count(DISTINCT city_id) AS cities
    FROM trail WHERE city_id <> home_city_id GROUP BY ALL
), at_home AS (SELECT user_id, homes, event_time FROM trail WHERE city_id = home_city_id)
SELECT t.user_id, row_number() OVER (PARTITION BY t.user_id ORDER BY t.homes) AS trip_no, home_city_id,
       a.event_time AS left_at, started_at, ended_at, b.event_time AS returned_at, messages, cities
FROM trips t
LEFT JOIN at_home a ON a.user_id = t.user_id AND a.homes = t.homes
LEFT JOIN at_home b ON b.user_id = t.user_id AND b.homes = t.homes + 1
