-- Distinct users and channels among the subscriptions.
SELECT user_id, channel_id, count(*) AS subscriptions, min(event_time) AS first_time
FROM {typed_events}
WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel_id IS NOT NULL
GROUP BY ALL
