-- Totals of the four tables for each zone of the enriched messages.
WITH profiles AS MATERIALIZED {user_mart},
     weeks AS MATERIALIZED {zone_mart},
     pairs AS MATERIALIZED {recommended_pairs}
SELECT zone_id, messages,
       (SELECT count(*) FROM profiles WHERE act_city IS NOT DISTINCT FROM z.zone_id) AS current_users,
       (SELECT coalesce(sum(travel_count), 0)::BIGINT FROM profiles WHERE act_city IS NOT DISTINCT FROM z.zone_id)
           AS visits,
       (SELECT count(*) FROM profiles WHERE home_city_id = z.zone_id) AS residents,
       (SELECT coalesce(sum(week_message + week_reaction + week_subscription + week_user), 0)::BIGINT
        FROM weeks w WHERE w.zone_id IS NOT DISTINCT FROM z.zone_id) AS activity,
       (SELECT count(*) FROM pairs p WHERE p.zone_id IS NOT DISTINCT FROM z.zone_id) AS recommendations
FROM (SELECT city_id AS zone_id, count(*) AS messages FROM {enriched_messages} GROUP BY ALL) z
