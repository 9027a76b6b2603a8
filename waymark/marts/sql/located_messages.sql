-- Messages with a sender and both coordinates.
SELECT message_id, user_id, event_time, lat, lon, message_to, message_text
FROM {typed_events}
WHERE event_type = 'message' AND user_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
