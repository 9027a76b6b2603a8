-- The zone mart with years kept apart.
WITH weeks AS MATERIALIZED (
    SELECT year(event_time)::INT AS year, month(event_time)::INT AS month,
           isoyear(event_time)::INT AS week_year, week(event_time)::INT AS week, zone_id,
           count(*) FILTER (event_type = 'message') AS week_message,
           count(*) FILTER (event_type = 'reaction') AS week_reaction,
           count(*) FILTER (event_type = 'subscription') AS week_subscription,
           count(*) FILTER (event_type = 'registration') AS week_user
    FROM {activity_log}
    GROUP BY ALL
), months AS (
    SELECT year, month, zone_id,
           sum(week_message)::BIGINT AS month_message, sum(week_reaction)::BIGINT AS month_reaction,
           sum(week_subscription)::BIGINT AS month_subscription, sum(week_user)::BIGINT AS month_user
    FROM weeks
    GROUP BY ALL
)
SELECT * FROM weeks LEFT JOIN months USING (year, month, zone_id)
