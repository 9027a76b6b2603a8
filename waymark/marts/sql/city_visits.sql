-- Runs of a user's messages under one city name.
WITH compared AS (
    SELECT *, lag(city_name) OVER (PARTITION BY user_id ORDER BY n) AS name_before FROM {numbered_messages}
), numbered AS (
    SELECT *, count(*) FILTER (name_before IS NULL OR name_before <> city_name)
                  OVER (PARTITION BY user_id ORDER BY n) AS visit_no
    FROM compared
)
SELECT user_id, visit_no, first(city_id ORDER BY n) AS city_id, first(city_name ORDER BY n) AS city_name,
       min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS messages
FROM numbered
GROUP BY user_id, visit_no
