-- Walk each user's messages in order, carrying the anchor along. Groups that last twenty minutes are stays.
WITH RECURSIVE trail AS MATERIALIZED (
    SELECT user_id, event_time, lat_msg AS lat, lon_msg AS lon, city_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n) AS step
    FROM {numbered_messages}
    WHERE isfinite(lat_msg) AND isfinite(lon_msg)
), walk AS (
    SELECT user_id, step, event_time, struct_pack(step, lat, lon, city_id) AS anchor FROM trail WHERE step = 1
    UNION ALL
    SELECT t.user_id, t.step, t.event_time,
           CASE WHEN t.event_time <= w.event_time + INTERVAL 86400 SECONDS
                 AND 2 * 6371.0 * asin(sqrt(least(1, abs(
                         pow(sin(radians(t.lat - w.anchor.lat) / 2), 2)
                         + cos(radians(t.lat)) * cos(radians(w.anchor.lat))
                           * pow(sin(radians(t.lon - w.anchor.lon) / 2), 2))))) <= 0.2
                THEN w.anchor ELSE struct_pack(t.step, t.lat, t.lon, t.city_id) END
    FROM walk w JOIN trail t ON t.user_id = w.user_id AND t.step = w.step + 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY started_at) AS stay_no,
       anchor.lat, anchor.lon, anchor.city_id, started_at, ended_at, messages
FROM (SELECT user_id, anchor, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS messages
      FROM walk GROUP BY ALL)
WHERE ended_at >= started_at + INTERVAL 1200 SECONDS
