-- The city and local time of each user's last message.
SELECT user_id, city_id AS act_city, city_name AS act_city_name,
       timezone(timezone, timezone('UTC', event_time)) AS local_time
FROM {numbered_messages}
QUALIFY n = max(n) OVER (PARTITION BY user_id)
