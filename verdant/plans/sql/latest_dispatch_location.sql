SELECT dispatch_id, driver_id, location_id, latitude, longitude, recorded_at
FROM driver_pings
WHERE dispatch_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY recorded_at DESC, location_id DESC) = 1
