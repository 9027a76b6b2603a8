-- Successive visits per month, origin and destination.
WITH visits AS MATERIALIZED {city_visits}
SELECT date_trunc('month', b.started_at)::DATE AS month_start, a.city_id AS from_city_id, b.city_id AS to_city_id,
       count(*) AS moves, count(DISTINCT a.user_id) AS users,
       list_sort(list(date_diff('second', a.ended_at, b.started_at)))[(count(*) + 1) // 2] AS median_gap_seconds
FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.visit_no + 1 = b.visit_no
WHERE a.city_id <> b.city_id
GROUP BY 1, 2, 3
