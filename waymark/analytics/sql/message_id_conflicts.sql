-- Message ids that occur more than once.
SELECT message_id, count(*) AS copies,
       count(DISTINCT (user_id, event_time, lat, lon, message_to, message_text)) AS versions,
       count(DISTINCT (lat, lon)) AS positions, min(load_date) AS first_load, max(load_date) AS last_load
FROM {typed_events}
WHERE message_id IS NOT NULL
GROUP BY message_id
HAVING count(*) > 1
