-- Users linked by chains of partners, who subscribed to three channels within a minute of each other.
WITH RECURSIVE subscriptions AS MATERIALIZED (
    SELECT DISTINCT user_id, channel_id, epoch_us(event_time) AS micros
    FROM {typed_events:both_logs}
    WHERE event_type = 'subscription'
), arcs AS MATERIALIZED (
    SELECT * FROM (
        SELECT DISTINCT a.user_id AS src, b.user_id AS dst, channel_id
        FROM subscriptions a JOIN subscriptions b USING (channel_id)
        WHERE a.user_id <> b.user_id AND abs(a.micros - b.micros) <= 60000000)
    QUALIFY count(*) OVER (PARTITION BY src, dst) >= 3
), reached(user_id, origin) AS (
    SELECT src, src FROM arcs
    UNION
    SELECT dst, origin FROM reached JOIN arcs ON src = user_id WHERE dst > origin
), rings AS (
    SELECT user_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size
    FROM reached GROUP BY user_id
)
SELECT user_id, ring_id, ring_size, count(DISTINCT dst) AS partners, count(DISTINCT channel_id) AS channels
FROM rings JOIN arcs ON src = user_id
GROUP BY ALL
