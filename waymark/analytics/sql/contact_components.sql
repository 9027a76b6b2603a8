-- Users linked by chains of two-way contacts. Only a user smaller than all their friends can name a component.
WITH RECURSIVE arcs AS MATERIALIZED {contact_arcs}, reached(user_id, origin) AS (
    SELECT src, src FROM arcs GROUP BY src HAVING NOT bool_or(two_way AND dst < src)
    UNION
    SELECT dst, origin FROM reached JOIN arcs ON src = user_id WHERE two_way AND dst > origin
)
SELECT user_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY user_id
