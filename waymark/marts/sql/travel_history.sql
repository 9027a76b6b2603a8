-- Each user's visits, counted and listed.
SELECT user_id, count(*) AS travel_count,
       coalesce(list(city_name ORDER BY visit_no) FILTER (city_name IS NOT NULL), []) AS travel_array
FROM {city_visits}
GROUP BY user_id
