-- Everything that the zone mart counts.
SELECT user_id, event_time, 'message' AS event_type, city_id AS zone_id FROM {enriched_messages}
UNION ALL
SELECT * FROM {registrations}
UNION ALL
SELECT user_id, e.event_time, event_type, zone_id
FROM {typed_events} e JOIN {latest_positions} USING (user_id)
WHERE event_type <> 'message' AND e.event_time IS NOT NULL AND zone_id IS NOT NULL
