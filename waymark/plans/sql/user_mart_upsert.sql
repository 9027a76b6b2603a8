-- The user mart of the grown log, compared with the one before.
WITH a AS MATERIALIZED {user_mart}, b AS MATERIALIZED {user_mart:grown_log}
SELECT b.*, CASE WHEN a.user_id IS NULL THEN 'inserted' WHEN a IS DISTINCT FROM b THEN 'updated'
                 ELSE 'unchanged' END AS change
FROM b LEFT JOIN a ON a.user_id = b.user_id
UNION ALL
SELECT *, 'deleted' FROM a ANTI JOIN b USING (user_id)
