-- Ids with at least 0.2% of their role's rows.
WITH typed AS MATERIALIZED {typed_events}
SELECT role, id, count(*) AS events, sum(count(*)) OVER (PARTITION BY role)::BIGINT AS total
FROM (SELECT 'sender' AS role, user_id AS id FROM typed WHERE event_type = 'message'
      UNION ALL SELECT 'recipient', message_to FROM typed
      UNION ALL SELECT 'channel', channel_id FROM typed)
WHERE id IS NOT NULL
GROUP BY role, id
QUALIFY count(*) * 500 >= total
