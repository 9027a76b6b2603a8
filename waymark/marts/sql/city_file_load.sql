-- The city dimension made from the lines of the city file.
WITH split AS (
    SELECT [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line || ';', '("[^"]*"|[^;]*);', 1)] AS fields
    FROM city_file
), cities AS (
    SELECT fields[1] AS id, fields[2] AS city, fields[3] AS lat, fields[4] AS lng FROM split
)
SELECT * FROM {city_dimension}
