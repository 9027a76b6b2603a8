-- Events and users per zone and hour, by each event's own position.
SELECT city_id AS zone_id, date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (event_type = 'message') AS messages, count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions, count(DISTINCT user_id) AS users
FROM {geocode_events}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND city_id IS NOT NULL
GROUP BY 1, 2
