-- Each user's last enriched message.
SELECT user_id, message_id, event_time, lat_msg AS lat, lon_msg AS lon, city_id AS zone_id, timezone
FROM {numbered_messages}
QUALIFY n = max(n) OVER (PARTITION BY user_id)
