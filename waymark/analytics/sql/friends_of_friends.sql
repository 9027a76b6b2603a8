-- Strangers with at least two friends in common.
WITH arcs AS MATERIALIZED {contact_arcs}, pairs AS (
    SELECT a.src AS user_left, b.src AS user_right, count(*) AS common_friends
    FROM arcs a JOIN arcs b ON a.dst = b.dst AND a.src < b.src
    WHERE a.two_way AND b.two_way
    GROUP BY ALL
)
SELECT user_left, user_right, common_friends, coalesce(shared_channels, 0) AS shared_channels
FROM pairs LEFT JOIN {channel_sharing_pairs} USING (user_left, user_right)
WHERE common_friends >= 2 AND NOT EXISTS (SELECT 1 FROM arcs WHERE src = user_left AND dst = user_right)
