-- Ordered route per dispatch with leg and running distance.
WITH p AS (
    SELECT DISTINCT location_id, dispatch_id, latitude, longitude, recorded_at
    FROM driver_pings
    WHERE dispatch_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), l AS (
    SELECT dispatch_id, location_id, recorded_at,
           row_number() OVER w AS seq,
           coalesce(2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin(radians(CAST(latitude AS DOUBLE) - CAST(lag(latitude) OVER w AS DOUBLE)) / 2), 2)
               + cos(radians(CAST(lag(latitude) OVER w AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE)))
               * pow(sin(radians(CAST(longitude AS DOUBLE) - CAST(lag(longitude) OVER w AS DOUBLE)) / 2), 2))))), 0.0) AS leg_km
    FROM p
    WINDOW w AS (PARTITION BY dispatch_id ORDER BY recorded_at, location_id)
)
SELECT dispatch_id, location_id, CAST(seq AS INTEGER) AS seq, leg_km,
       sum(leg_km) OVER (PARTITION BY dispatch_id ORDER BY recorded_at, location_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_km
FROM l
