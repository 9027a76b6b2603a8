-- Pairs that survive each recommendation condition, per zone and radius.
WITH pairs AS (
    SELECT * FROM (SELECT * FROM {user_distances} WHERE user_left < user_right AND distance_km <= 2)
    LEFT JOIN {channel_sharing_pairs} USING (user_left, user_right)
    LEFT JOIN {contact_pairs} USING (user_left, user_right)
)
SELECT zone_id, radius_m, users, count(user_left) AS nearby, count(shared_channels) AS sharing,
       count(shared_channels) FILTER (two_way IS NULL) AS recommended
FROM (SELECT zone_id, count(*) AS users FROM {latest_positions} GROUP BY ALL)
CROSS JOIN (VALUES (250), (500), (1000), (2000)) radii(radius_m)
LEFT JOIN pairs ON zone_left IS NOT DISTINCT FROM zone_id AND distance_km <= radius_m / 1000
GROUP BY 1, 2, 3
