-- The raw events that all other definitions read.
SELECT * FROM geo_events
