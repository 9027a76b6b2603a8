-- The log after the next delivery.
SELECT * FROM geo_events UNION ALL SELECT * FROM geo_events_new
