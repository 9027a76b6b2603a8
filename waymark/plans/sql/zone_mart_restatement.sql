-- The zone mart of the grown log minus the one before.
SELECT month, week, zone_id,
       sum(sign * week_message)::BIGINT AS message_change, sum(sign * week_reaction)::BIGINT AS reaction_change,
       sum(sign * week_subscription)::BIGINT AS subscription_change, sum(sign * week_user)::BIGINT AS user_change
FROM (SELECT *, 1 AS sign FROM {zone_mart:grown_log} UNION ALL SELECT *, -1 FROM {zone_mart})
GROUP BY month, week, zone_id
HAVING message_change <> 0 OR reaction_change <> 0 OR subscription_change <> 0 OR user_change <> 0
