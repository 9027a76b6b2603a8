-- Distinct typed events that have a user and a time.
SELECT DISTINCT * EXCLUDE (load_date) FROM {typed_events} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
