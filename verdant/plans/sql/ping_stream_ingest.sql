-- Each distinct ping with possible coordinates once.
SELECT DISTINCT location_id, driver_id, dispatch_id, latitude, longitude, recorded_at
FROM driver_pings
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
