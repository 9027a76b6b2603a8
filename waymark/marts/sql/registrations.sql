-- Each user's first enriched message.
SELECT user_id, event_time, 'registration' AS event_type, city_id AS zone_id FROM {numbered_messages} WHERE n = 1
