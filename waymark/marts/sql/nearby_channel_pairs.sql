-- Nearby pairs with a channel in common.
SELECT user_left, user_right, zone_left AS zone_id, distance_km, shared_channels
FROM {channel_sharing_pairs} JOIN {nearby_user_pairs} USING (user_left, user_right)
