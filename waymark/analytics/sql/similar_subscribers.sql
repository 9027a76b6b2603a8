-- Pairs of users with five or more channels each and a Jaccard similarity of at least a half.
WITH sizes AS MATERIALIZED (SELECT user_id, count(*) AS size FROM {channel_memberships} GROUP BY ALL HAVING size >= 5)
SELECT user_left, user_right, shared_channels, shared_channels / (a.size + b.size - shared_channels) AS jaccard
FROM {channel_sharing_pairs} JOIN sizes a ON a.user_id = user_left JOIN sizes b ON b.user_id = user_right
WHERE jaccard >= 0.5
