-- Pings and kilometres per driver and day.
WITH p AS (
    SELECT DISTINCT location_id, driver_id, latitude, longitude, recorded_at
    FROM driver_pings
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), l AS (
    SELECT driver_id, CAST(recorded_at AS DATE) AS day,
           coalesce(2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin(radians(CAST(latitude AS DOUBLE) - CAST(lag(latitude) OVER w AS DOUBLE)) / 2), 2)
               + cos(radians(CAST(lag(latitude) OVER w AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE)))
               * pow(sin(radians(CAST(longitude AS DOUBLE) - CAST(lag(longitude) OVER w AS DOUBLE)) / 2), 2))))), 0.0) AS leg
    FROM p
    WINDOW w AS (PARTITION BY driver_id, CAST(recorded_at AS DATE) ORDER BY recorded_at, location_id)
)
SELECT driver_id, day, count(*) AS pings, sum(leg) AS km FROM l GROUP BY driver_id, day
