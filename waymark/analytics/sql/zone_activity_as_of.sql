-- Reactions and subscriptions by the user's zone at the time.
SELECT date_trunc('month', e.event_time)::DATE AS month_start, event_type, t.zone_id, count(*) AS events,
       count(*) FILTER (t.zone_id <> p.zone_id) AS elsewhere_now
FROM (SELECT * FROM {typed_events} WHERE event_type <> 'message' AND user_id IS NOT NULL AND event_time IS NOT NULL) e
ASOF LEFT JOIN {zone_timeline} t ON e.user_id = t.user_id AND e.event_time >= t.event_time
LEFT JOIN {latest_positions} p ON e.user_id = p.user_id
GROUP BY 1, 2, 3
