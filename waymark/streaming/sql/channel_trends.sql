-- The ten channels with most distinct subscribers in every seven days.
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT user_id) DESC, channel_id)::INT AS rank,
       channel_id, count(DISTINCT user_id) AS subscribers
FROM (SELECT *, event_time::DATE - back::INT AS window_start FROM {typed_events}, range(7) days(back))
WHERE user_id IS NOT NULL AND channel_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY window_start, channel_id
QUALIFY rank <= 10
