-- Each user's five nearest other users.
SELECT user_left AS user_id, row_number() OVER (PARTITION BY user_left ORDER BY distance_km, user_right)::INT AS rank,
       user_right AS neighbour_id, distance_km
FROM {user_distances}
QUALIFY rank <= 5
