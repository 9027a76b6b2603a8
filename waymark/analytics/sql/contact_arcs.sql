-- Each contact pair from both ends.
SELECT unnest([user_left, user_right]) AS src, unnest([user_right, user_left]) AS dst, two_way FROM {contact_pairs}
