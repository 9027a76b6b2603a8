-- One flat row per event of a known type.
WITH clocks AS (
    SELECT *, [TRY_STRPTIME(regexp_extract(text, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1),
                            '%Y-%m-%d %H:%M:%S')
               FOR text IN [event.datetime, event.message_ts]] AS message_times
    FROM {event_log}
    WHERE event_type IN ('message', 'reaction', 'subscription')
)
SELECT event_type,
       CASE event_type WHEN 'message' THEN event.message_from::VARCHAR
                       WHEN 'reaction' THEN event.reaction_from
                       ELSE event.subscription_user END AS user_id,
       CASE WHEN event_type = 'message' THEN coalesce(message_times[1], message_times[2])
            WHEN regexp_matches(event.datetime, ':.*[+-]\d')
                THEN make_timestamp(epoch_us(TRY_CAST(trim(event.datetime) AS TIMESTAMPTZ)))
            ELSE TRY_CAST(trim(event.datetime) AS TIMESTAMP) END AS event_time,
       lat,
       lon,
       CASE WHEN event_type = 'message' THEN event.message_id::VARCHAR END AS message_id,
       CASE WHEN event_type = 'message' THEN event.message_to::VARCHAR END AS message_to,
       CASE WHEN event_type = 'message' THEN event.message END AS message_text,
       CASE WHEN event_type = 'subscription' THEN event.subscription_channel::VARCHAR END AS channel_id,
       load_date
FROM clocks
