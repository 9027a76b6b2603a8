-- Recommended pairs before and after the next delivery.
WITH a AS MATERIALIZED {recommended_pairs}, b AS MATERIALIZED {recommended_pairs:grown_log}
SELECT user_left, user_right, CASE WHEN a.user_left IS NULL THEN 'added' ELSE 'kept' END AS status, b.zone_id
FROM b LEFT JOIN a USING (user_left, user_right)
UNION ALL
SELECT user_left, user_right, CASE WHEN two_way IS NULL THEN 'apart' ELSE 'contacted' END, zone_id
FROM (SELECT * FROM a ANTI JOIN b USING (user_left, user_right))
LEFT JOIN {contact_pairs:next_delivery} USING (user_left, user_right)
