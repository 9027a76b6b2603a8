-- Cities with two readable coordinates, and their time zones.
SELECT * FROM (
    SELECT CASE WHEN regexp_full_match(id, '\s*[+-]?\d+\s*') THEN TRY_CAST(id AS INTEGER) END AS city_id,
           c.city AS city_name,
           TRY_CAST(replace(lat, ',', '.') AS DOUBLE) AS lat,
           TRY_CAST(replace(lng, ',', '.') AS DOUBLE) AS lng,
           coalesce(z.timezone, 'Australia/Sydney') AS timezone
    FROM cities c LEFT JOIN city_timezones z ON c.city = z.city
)
WHERE lat IS NOT NULL AND lng IS NOT NULL
