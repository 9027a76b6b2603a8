-- Each user's events, cut at pauses of more than 30 minutes.
WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS pause
    FROM {typed_events}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) FILTER (event_type = 'message') AS messages, count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM paused)
GROUP BY user_id, session_no
