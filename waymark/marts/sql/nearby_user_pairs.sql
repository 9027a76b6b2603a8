-- Pairs of users at most one kilometre apart.
SELECT * FROM {user_distances} WHERE user_left < user_right AND distance_km <= 1
