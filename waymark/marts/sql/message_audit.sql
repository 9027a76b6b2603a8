-- What becomes of the raw messages.
WITH located AS MATERIALIZED {located_messages}
SELECT raw_messages, located, untimed, without_id, located - untimed - enriched AS merged, enriched
FROM (SELECT count(*) AS raw_messages FROM {event_log} WHERE event_type = 'message'),
     (SELECT count(*) AS located,
             count(*) FILTER (event_time IS NULL) AS untimed,
             count(*) FILTER (event_time IS NOT NULL AND message_id IS NULL) AS without_id
      FROM located),
     (SELECT count(*) AS enriched FROM (SELECT DISTINCT message_id FROM located WHERE event_time IS NOT NULL))
