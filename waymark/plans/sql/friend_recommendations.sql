-- The recommended pairs, stamped with the run time.
SELECT user_left, user_right, TIMESTAMP '2025-01-06 03:00:00' AS processed_dttm, zone_id,
       timezone('Australia/Sydney', timezone('UTC', processed_dttm)) AS local_time
FROM {recommended_pairs}
