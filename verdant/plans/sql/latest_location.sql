-- Newest valid position per driver.
SELECT driver_id, location_id, latitude, longitude, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY recorded_at DESC, location_id DESC) AS rn
    FROM driver_pings
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
) r WHERE rn = 1
