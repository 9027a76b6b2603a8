-- Nearby pairs with a channel in common and no message between them.
SELECT user_left, user_right, zone_id
FROM {nearby_channel_pairs} ANTI JOIN {contact_pairs} USING (user_left, user_right)
