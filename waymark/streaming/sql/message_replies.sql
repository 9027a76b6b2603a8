-- Direct messages with the earliest reply within an hour.
WITH sent AS MATERIALIZED (
    SELECT DISTINCT user_id AS sender, message_to AS recipient, event_time AS sent_at
    FROM {typed_events} WHERE user_id <> message_to AND event_time IS NOT NULL
)
SELECT a.sender, a.recipient, a.sent_at, min(b.sent_at) AS replied_at,
       date_diff('second', a.sent_at, min(b.sent_at)) AS reply_seconds
FROM sent a
LEFT JOIN sent b ON a.sender = b.recipient AND a.recipient = b.sender
                AND b.sent_at > a.sent_at AND b.sent_at <= a.sent_at + INTERVAL 1 HOUR
GROUP BY 1, 2, 3
