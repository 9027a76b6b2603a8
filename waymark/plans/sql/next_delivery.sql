-- The next delivery on its own.
SELECT * FROM geo_events_new
