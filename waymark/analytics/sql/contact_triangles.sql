-- Contacts, triangles and clustering coefficient per user.
WITH arcs AS MATERIALIZED {contact_arcs}, closed AS (
    SELECT a.src, count(*) AS found
    FROM arcs a JOIN arcs b ON a.src = b.src AND a.dst < b.dst JOIN arcs c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY ALL
)
SELECT src AS user_id, contacts, coalesce(found, 0) AS triangles,
       coalesce(2 * found / (contacts * (contacts - 1)), 0) AS clustering
FROM (SELECT src, count(*) AS contacts FROM arcs GROUP BY ALL) LEFT JOIN closed USING (src)
