-- The rows of the log and its four tables before and after the erasure, and those found both times.
WITH editions(table_name, is_old, content) AS (
    SELECT 'geo_events', true, to_json(t) FROM {event_log} t
    UNION ALL SELECT 'geo_events', false, to_json(t) FROM {erased_log} t
    UNION ALL SELECT 'enrich_messages', true, to_json(t) FROM {enriched_messages} t
    UNION ALL SELECT 'enrich_messages', false, to_json(t) FROM {enriched_messages:erased_log} t
    UNION ALL SELECT 'user_mart', true, to_json(t) FROM {user_mart} t
    UNION ALL SELECT 'user_mart', false, to_json(t) FROM {user_mart:erased_log} t
    UNION ALL SELECT 'zone_mart', true, to_json(t) FROM {zone_mart} t
    UNION ALL SELECT 'zone_mart', false, to_json(t) FROM {zone_mart:erased_log} t
    UNION ALL SELECT 'friend_recommendations', true, to_json(t) FROM {friend_recommendations} t
    UNION ALL SELECT 'friend_recommendations', false, to_json(t) FROM {friend_recommendations:erased_log} t
), copies AS (
    SELECT table_name, count(*) FILTER (is_old) AS earlier, count(*) FILTER (NOT is_old) AS later
    FROM editions GROUP BY table_name, content
    UNION ALL
    SELECT unnest(['geo_events', 'enrich_messages', 'user_mart', 'zone_mart', 'friend_recommendations']), 0, 0
)
SELECT table_name, sum(earlier)::BIGINT AS rows_before, sum(later)::BIGINT AS rows_after,
       sum(least(earlier, later))::BIGINT AS rows_unchanged
FROM copies
GROUP BY table_name
