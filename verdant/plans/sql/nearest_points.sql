-- The 3 nearest live nurseries within 50 km of each ad's pickup point.
WITH d AS (
    SELECT a.ad_id, n.nursery_id,
           2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin(radians(CAST(n.latitude AS DOUBLE) - CAST(a.pickup_latitude AS DOUBLE)) / 2), 2)
               + cos(radians(CAST(a.pickup_latitude AS DOUBLE))) * cos(radians(CAST(n.latitude AS DOUBLE)))
               * pow(sin(radians(CAST(n.longitude AS DOUBLE) - CAST(a.pickup_longitude AS DOUBLE)) / 2), 2))))) AS distance_km
    FROM market_ads a, nurseries n
    WHERE a.pickup_latitude IS NOT NULL AND a.pickup_longitude IS NOT NULL
      AND n.latitude IS NOT NULL AND n.longitude IS NOT NULL AND n.deleted_at IS NULL
)
SELECT ad_id, nursery_id, CAST(rank AS INTEGER) AS rank, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY distance_km, nursery_id) AS rank
    FROM d WHERE distance_km <= 50
) r WHERE rank <= 3
