-- The zone of each user's last message in every second in which they wrote.
SELECT user_id, event_time, last(city_id ORDER BY n) AS zone_id FROM {numbered_messages} GROUP BY user_id, event_time
