-- Direct messages by the zones of sender and recipient at the time.
SELECT city_id AS from_zone_id, zone_id AS to_zone_id, count(*) AS messages,
       count(DISTINCT m.user_id) AS senders, count(DISTINCT message_to) AS recipients
FROM (SELECT * FROM {enriched_messages} WHERE message_to <> user_id) m
ASOF LEFT JOIN {zone_timeline} t ON m.message_to = t.user_id AND m.event_time >= t.event_time
GROUP BY 1, 2
