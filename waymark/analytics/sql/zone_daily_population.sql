-- Every user's zone on every day, counted.
WITH zoned AS MATERIALIZED (
    SELECT user_id, event_time::DATE AS day, last(city_id ORDER BY n) AS zone_id
    FROM {numbered_messages} WHERE city_id IS NOT NULL GROUP BY 1, 2
), calendar AS (
    SELECT user_id, day
    FROM (SELECT DISTINCT user_id FROM zoned),
         (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM zoned)
), placed AS MATERIALIZED (
    SELECT c.day, zone_id, lag(zone_id) OVER (PARTITION BY c.user_id ORDER BY c.day) AS yesterday
    FROM calendar c ASOF JOIN zoned z ON c.user_id = z.user_id AND c.day >= z.day
)
SELECT zone_id, day, coalesce(users, 0) AS users, coalesce(arrivals, 0) AS arrivals,
       coalesce(departures, 0) AS departures
FROM (SELECT zone_id, day, count(*) AS users, count(*) FILTER (yesterday IS DISTINCT FROM zone_id) AS arrivals
      FROM placed GROUP BY 1, 2)
FULL JOIN (SELECT yesterday AS zone_id, day, count(*) AS departures
           FROM placed WHERE yesterday <> placed.zone_id GROUP BY 1, 2) USING (zone_id, day)
