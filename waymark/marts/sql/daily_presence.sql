-- Messages per user, UTC day and city.
SELECT user_id, event_time::DATE AS day, city_id, city_name, count(*) AS messages, max(event_time) AS last_time
FROM {enriched_messages}
GROUP BY ALL
