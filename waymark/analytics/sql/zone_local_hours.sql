-- Messages per zone, local weekday and hour.
SELECT city_id AS zone_id, isodow(clock)::INT AS weekday, hour(clock)::INT AS hour, count(*) AS messages,
       count(DISTINCT user_id) AS users, count(*) / sum(count(*)) OVER (PARTITION BY city_id)::DOUBLE AS share
FROM (SELECT *, timezone(timezone, timezone('UTC', event_time)) AS clock FROM {enriched_messages})
WHERE city_id IS NOT NULL
GROUP BY 1, 2, 3
