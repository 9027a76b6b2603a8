-- Unordered pairs of users with a raw message between them.
SELECT least(user_id, message_to) AS user_left, greatest(user_id, message_to) AS user_right,
       count(*) FILTER (user_id < message_to) AS left_to_right,
       count(*) FILTER (user_id > message_to) AS right_to_left,
       count(DISTINCT user_id) = 2 AS two_way
FROM {typed_events}
WHERE event_type = 'message' AND user_id <> message_to
GROUP BY 1, 2
