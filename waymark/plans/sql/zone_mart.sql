-- Activity per month, ISO week and zone, with the month's totals.
SELECT * FROM (
    SELECT month(event_time)::INT AS month, week(event_time)::INT AS week, zone_id,
           count(*) FILTER (event_type = 'message') AS week_message,
           count(*) FILTER (event_type = 'reaction') AS week_reaction,
           count(*) FILTER (event_type = 'subscription') AS week_subscription,
           count(*) FILTER (event_type = 'registration') AS week_user
    FROM {activity_log}
    GROUP BY ALL
) LEFT JOIN {monthly_activity} USING (month, zone_id)
