-- The ten channels with most members in each zone.
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY count(*) DESC, channel_id)::INT AS rank, channel_id,
       count(*) AS members, count(*) / sum(count(*)) OVER (PARTITION BY channel_id)::DOUBLE AS local_share
FROM {channel_memberships} JOIN {latest_positions} USING (user_id)
WHERE zone_id IS NOT NULL
GROUP BY zone_id, channel_id
QUALIFY rank <= 10
