-- Activity per month and zone, years added together.
SELECT month(event_time)::INT AS month, zone_id,
       count(*) FILTER (event_type = 'message') AS month_message,
       count(*) FILTER (event_type = 'reaction') AS month_reaction,
       count(*) FILTER (event_type = 'subscription') AS month_subscription,
       count(*) FILTER (event_type = 'registration') AS month_user
FROM {activity_log}
GROUP BY ALL
