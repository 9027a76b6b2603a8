-- Each user's five best recommendations.
WITH arcs AS MATERIALIZED {contact_arcs}, pairs AS (
    SELECT *, (SELECT count(*) FROM arcs a JOIN arcs b USING (dst) WHERE a.src = user_left AND b.src = user_right)
                  AS common_contacts
    FROM {nearby_channel_pairs} ANTI JOIN arcs ON user_left = src AND user_right = dst
), candidates AS (
    SELECT unnest([user_left, user_right]) AS user_id, unnest([user_right, user_left]) AS candidate_id, * FROM pairs
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY shared_channels DESC, common_contacts DESC, distance_km, candidate_id
       )::INT AS rank,
       candidate_id, shared_channels, common_contacts, distance_km,
       timezone(timezone, timezone('UTC', TIMESTAMP '2025-01-06 03:00:00')) AS local_time
FROM candidates JOIN {latest_positions} USING (user_id)
QUALIFY rank <= 5
