-- Rows and loads per event day and kind, over the log and its next delivery.
WITH placed AS (
    SELECT event_time::DATE AS event_day, event_type AS kind, load_date, false AS is_new FROM {typed_events}
    UNION ALL
    SELECT event_time::DATE, event_type, load_date, true FROM {typed_events:next_delivery}
    UNION ALL
    SELECT NULL, 'other', load_date, is_new
    FROM (SELECT *, false AS is_new FROM {event_log} UNION ALL SELECT *, true FROM {next_delivery})
    WHERE coalesce(event_type, '') NOT IN ('message', 'reaction', 'subscription')
)
SELECT event_day, kind, count(*) AS events, count(*) FILTER (is_new) AS added,
       count(DISTINCT load_date) AS loads, max(load_date) AS last_load
FROM placed
GROUP BY ALL
