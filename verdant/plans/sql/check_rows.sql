-- Coordinate bounds and non-negative quantities and amounts; nulls pass.
SELECT DISTINCT table_name, rule, row_key FROM (
    SELECT 'nurseries' AS table_name, 'lat_range' AS rule, CAST(nursery_id AS VARCHAR) AS row_key FROM nurseries WHERE NOT latitude BETWEEN -90 AND 90
    UNION ALL SELECT 'nurseries', 'lon_range', CAST(nursery_id AS VARCHAR) FROM nurseries WHERE NOT longitude BETWEEN -180 AND 180
    UNION ALL SELECT 'market_ads', 'lat_range', CAST(ad_id AS VARCHAR) FROM market_ads WHERE NOT pickup_latitude BETWEEN -90 AND 90
    UNION ALL SELECT 'market_ads', 'lon_range', CAST(ad_id AS VARCHAR) FROM market_ads WHERE NOT pickup_longitude BETWEEN -180 AND 180
    UNION ALL SELECT 'driver_pings', 'lat_range', CAST(location_id AS VARCHAR) FROM driver_pings WHERE NOT latitude BETWEEN -90 AND 90
    UNION ALL SELECT 'driver_pings', 'lon_range', CAST(location_id AS VARCHAR) FROM driver_pings WHERE NOT longitude BETWEEN -180 AND 180
    UNION ALL SELECT 'nursery_inventory', 'quantity_nonneg', CAST(inventory_id AS VARCHAR) FROM nursery_inventory WHERE available_quantity < 0
    UNION ALL SELECT 'payments', 'amount_nonneg', CAST(payment_id AS VARCHAR) FROM payments WHERE amount < 0
) v
