-- Primary and unique key values seen more than once.
SELECT 'nurseries' AS table_name, 'nursery_id' AS key_name, CAST(nursery_id AS VARCHAR) AS key_value, count(*) AS count
FROM nurseries WHERE nursery_id IS NOT NULL GROUP BY nursery_id HAVING count(*) > 1
UNION ALL
SELECT 'nursery_inventory' AS table_name, 'inventory_id' AS key_name, CAST(inventory_id AS VARCHAR) AS key_value, count(*) AS count
FROM nursery_inventory WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) > 1
UNION ALL
SELECT 'quotations' AS table_name, 'quotation_id' AS key_name, CAST(quotation_id AS VARCHAR) AS key_value, count(*) AS count
FROM quotations WHERE quotation_id IS NOT NULL GROUP BY quotation_id HAVING count(*) > 1
UNION ALL
SELECT 'nursery_orders' AS table_name, 'order_id' AS key_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS count
FROM nursery_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'market_ads' AS table_name, 'ad_id' AS key_name, CAST(ad_id AS VARCHAR) AS key_value, count(*) AS count
FROM market_ads WHERE ad_id IS NOT NULL GROUP BY ad_id HAVING count(*) > 1
UNION ALL
SELECT 'market_ad_views' AS table_name, 'view_id' AS key_name, CAST(view_id AS VARCHAR) AS key_value, count(*) AS count
FROM market_ad_views WHERE view_id IS NOT NULL GROUP BY view_id HAVING count(*) > 1
UNION ALL
SELECT 'driver_pings' AS table_name, 'location_id' AS key_name, CAST(location_id AS VARCHAR) AS key_value, count(*) AS count
FROM driver_pings WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS key_name, CAST(payment_id AS VARCHAR) AS key_value, count(*) AS count
FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'user_subscriptions' AS table_name, 'user_subscription_id' AS key_name, CAST(user_subscription_id AS VARCHAR) AS key_value, count(*) AS count
FROM user_subscriptions WHERE user_subscription_id IS NOT NULL GROUP BY user_subscription_id HAVING count(*) > 1
UNION ALL
SELECT 'nurseries' AS table_name, 'nursery_code' AS key_name, CAST(nursery_code AS VARCHAR) AS key_value, count(*) AS count
FROM nurseries WHERE nursery_code IS NOT NULL GROUP BY nursery_code HAVING count(*) > 1
UNION ALL
SELECT 'market_ads' AS table_name, 'ad_code' AS key_name, CAST(ad_code AS VARCHAR) AS key_value, count(*) AS count
FROM market_ads WHERE ad_code IS NOT NULL GROUP BY ad_code HAVING count(*) > 1
UNION ALL
SELECT 'quotations' AS table_name, 'quotation_code' AS key_name, CAST(quotation_code AS VARCHAR) AS key_value, count(*) AS count
FROM quotations WHERE quotation_code IS NOT NULL GROUP BY quotation_code HAVING count(*) > 1
UNION ALL
SELECT 'nursery_orders' AS table_name, 'order_code' AS key_name, CAST(order_code AS VARCHAR) AS key_value, count(*) AS count
FROM nursery_orders WHERE order_code IS NOT NULL GROUP BY order_code HAVING count(*) > 1
UNION ALL
SELECT 'payments' AS table_name, 'payment_code' AS key_name, CAST(payment_code AS VARCHAR) AS key_value, count(*) AS count
FROM payments WHERE payment_code IS NOT NULL GROUP BY payment_code HAVING count(*) > 1
UNION ALL
SELECT 'user_subscriptions' AS table_name, 'subscription_code' AS key_name, CAST(subscription_code AS VARCHAR) AS key_value, count(*) AS count
FROM user_subscriptions WHERE subscription_code IS NOT NULL GROUP BY subscription_code HAVING count(*) > 1
UNION ALL
SELECT 'nursery_inventory' AS table_name, 'inventory_code' AS key_name, CAST(inventory_code AS VARCHAR) AS key_value, count(*) AS count
FROM nursery_inventory WHERE inventory_code IS NOT NULL GROUP BY inventory_code HAVING count(*) > 1
UNION ALL
SELECT 'nursery_inventory' AS table_name, 'nursery_id,plant_id,size_id' AS key_name, CAST(nursery_id AS VARCHAR) || ',' || CAST(plant_id AS VARCHAR) || ',' || CAST(size_id AS VARCHAR) AS key_value, count(*) AS count
FROM nursery_inventory WHERE nursery_id IS NOT NULL AND plant_id IS NOT NULL AND size_id IS NOT NULL GROUP BY nursery_id, plant_id, size_id HAVING count(*) > 1
