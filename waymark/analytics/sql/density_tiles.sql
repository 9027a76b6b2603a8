-- Messages and users per map tile at three sizes.
SELECT cells_per_degree, floor(lat_msg * cells_per_degree)::INT AS lat_cell,
       floor(lon_msg * cells_per_degree)::INT AS lon_cell, count(*) AS messages, count(DISTINCT user_id) AS users
FROM {enriched_messages}, (VALUES (1), (8), (64)) sizes(cells_per_degree)
WHERE abs(lat_msg) <= 90 AND abs(lon_msg) <= 180
GROUP BY ALL
