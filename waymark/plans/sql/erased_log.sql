-- The log without the users who were last seen before 6 July 2024, as actors or as recipients.
WITH dormant AS MATERIALIZED (
    SELECT user_id FROM {typed_events:event_log}
    WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING max(event_time) < TIMESTAMP '2024-07-06'
)
SELECT * REPLACE (
    CASE WHEN event.message_to::VARCHAR IN (FROM dormant)
         THEN struct_pack(message_id := event.message_id, message_from := event.message_from,
                          message_to := NULL::BIGINT, message := event.message,
                          datetime := event.datetime, message_ts := event.message_ts,
                          reaction_from := event.reaction_from, subscription_user := event.subscription_user,
                          subscription_channel := event.subscription_channel)
         ELSE event END AS event)
FROM geo_events
WHERE (event.message_from::VARCHAR IN (FROM dormant) OR event.reaction_from IN (FROM dormant)
       OR event.subscription_user IN (FROM dormant)) IS NOT TRUE
