-- Slices of two to four cities from the travel arrays.
SELECT travel_array[start:start + stops - 1] AS route, stops, count(*) AS occurrences, count(DISTINCT user_id) AS users
FROM (SELECT *, generate_subscripts(travel_array, 1) AS start FROM {travel_history}), (VALUES (2), (3), (4)) s(stops)
WHERE start + stops - 1 <= len(travel_array)
GROUP BY 1, 2
