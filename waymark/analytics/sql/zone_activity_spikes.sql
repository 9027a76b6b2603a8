-- Days with at least five events and three times the mean of the 28 days before.
WITH counts AS MATERIALIZED (
    SELECT zone_id, event_type, event_time::DATE AS day, count(*) AS events FROM {activity_log} GROUP BY ALL
)
SELECT a.zone_id, a.event_type, a.day, a.events, coalesce(sum(b.events), 0)::BIGINT AS previous_events
FROM counts a
LEFT JOIN counts b ON a.zone_id = b.zone_id AND a.event_type = b.event_type AND b.day BETWEEN a.day - 28 AND a.day - 1
WHERE a.zone_id IS NOT NULL AND a.events >= 5 AND a.day >= (SELECT min(day) + 28 FROM counts)
GROUP BY 1, 2, 3, 4
HAVING 28 * a.events >= 3 * previous_events
