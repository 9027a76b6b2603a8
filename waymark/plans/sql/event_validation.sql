-- Events per load day and first fault.
SELECT load_date, status, count(*) AS events
FROM (
    SELECT load_date,
           CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN event_time IS NULL THEN 'no_time'
                WHEN event_type = 'message' AND (lat IS NULL OR lon IS NULL) THEN 'no_position'
                WHEN event_type = 'message' AND (abs(lat) > 90 OR abs(lon) > 180) THEN 'bad_position'
                WHEN event_type = 'message' AND message_id IS NULL THEN 'no_message_id'
                WHEN event_type = 'subscription' AND channel_id IS NULL THEN 'no_channel'
                ELSE 'ok' END AS status
    FROM {typed_events}
    UNION ALL
    SELECT load_date, 'unknown_type' FROM {event_log}
    WHERE coalesce(event_type, '') NOT IN ('message', 'reaction', 'subscription')
)
GROUP BY ALL
