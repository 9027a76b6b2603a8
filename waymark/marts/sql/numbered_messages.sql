-- The enriched messages with n, their place in the user's message order.
SELECT * EXCLUDE (message_text),
       row_number() OVER (PARTITION BY user_id ORDER BY event_time, message_id NULLS FIRST) AS n
FROM {enriched_messages}
