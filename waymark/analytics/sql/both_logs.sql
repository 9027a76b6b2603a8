-- The events of the network itself and those of third-party apps.
SELECT * FROM geo_events UNION ALL SELECT * FROM app_events
