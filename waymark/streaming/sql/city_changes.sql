-- Sightings in another city than the user's sighting before.
SELECT user_id, event_time AS arrived_at, city_id AS to_city_id, lag(city_id) OVER ordered AS from_city_id,
       lag(event_time) OVER ordered AS last_seen_at
FROM (SELECT DISTINCT user_id, event_time, city_id FROM {geocode_events}
      WHERE event_type = 'message' AND user_id IS NOT NULL AND event_time IS NOT NULL AND city_id IS NOT NULL)
WINDOW ordered AS (PARTITION BY user_id ORDER BY event_time, city_id)
QUALIFY to_city_id <> from_city_id
