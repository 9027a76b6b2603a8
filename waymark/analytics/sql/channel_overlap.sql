-- Pairs of channels with at least two members in common.
WITH members AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY channel_id) AS size FROM {channel_memberships})
SELECT a.channel_id AS channel_left, b.channel_id AS channel_right, count(*) AS shared_members,
       a.size AS members_left, b.size AS members_right, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.channel_id < b.channel_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
