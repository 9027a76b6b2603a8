-- The enriched messages of the grown log, compared with those before.
SELECT b.*, CASE WHEN a.user_id IS NULL THEN 'inserted' WHEN a IS DISTINCT FROM b THEN 'updated'
                 ELSE 'unchanged' END AS change
FROM {enriched_messages:grown_log} b LEFT JOIN {enriched_messages} a ON a.message_id IS NOT DISTINCT FROM b.message_id
