-- Delays in days per load day and event type.
SELECT load_date, event_type, count(*) AS events, count(*) FILTER (delay >= 1) AS late_events,
       count(DISTINCT event_time::DATE) AS days_touched, max(delay) AS max_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay
FROM (SELECT *, (load_date - event_time::DATE)::INT AS delay FROM {typed_events})
WHERE delay IS NOT NULL
GROUP BY load_date, event_type
