-- Child rows whose non-null reference names no parent row.
SELECT DISTINCT * FROM (
SELECT 'nursery_inventory' AS child_table, 'nursery_id' AS child_column, CAST(inventory_id AS VARCHAR) AS row_key, CAST(nursery_id AS BIGINT) AS missing_value
FROM nursery_inventory WHERE nursery_id IS NOT NULL AND nursery_id NOT IN (SELECT nursery_id FROM nurseries WHERE nursery_id IS NOT NULL)
UNION ALL
SELECT 'quotations' AS child_table, 'nursery_id' AS child_column, CAST(quotation_id AS VARCHAR) AS row_key, CAST(nursery_id AS BIGINT) AS missing_value
FROM quotations WHERE nursery_id IS NOT NULL AND nursery_id NOT IN (SELECT nursery_id FROM nurseries WHERE nursery_id IS NOT NULL)
UNION ALL
SELECT 'quotations' AS child_table, 'buyer_nursery_id' AS child_column, CAST(quotation_id AS VARCHAR) AS row_key, CAST(buyer_nursery_id AS BIGINT) AS missing_value
FROM quotations WHERE buyer_nursery_id IS NOT NULL AND buyer_nursery_id NOT IN (SELECT nursery_id FROM nurseries WHERE nursery_id IS NOT NULL)
UNION ALL
SELECT 'nursery_orders' AS child_table, 'nursery_id' AS child_column, CAST(order_id AS VARCHAR) AS row_key, CAST(nursery_id AS BIGINT) AS missing_value
FROM nursery_orders WHERE nursery_id IS NOT NULL AND nursery_id NOT IN (SELECT nursery_id FROM nurseries WHERE nursery_id IS NOT NULL)
UNION ALL
SELECT 'nursery_orders' AS child_table, 'seller_nursery_id' AS child_column, CAST(order_id AS VARCHAR) AS row_key, CAST(seller_nursery_id AS BIGINT) AS missing_value
FROM nursery_orders WHERE seller_nursery_id IS NOT NULL AND seller_nursery_id NOT IN (SELECT nursery_id FROM nurseries WHERE nursery_id IS NOT NULL)
UNION ALL
SELECT 'nursery_orders' AS child_table, 'buyer_nursery_id' AS child_column, CAST(order_id AS VARCHAR) AS row_key, CAST(buyer_nursery_id AS BIGINT) AS missing_value
FROM nursery_orders WHERE buyer_nursery_id IS NOT NULL AND buyer_nursery_id NOT IN (SELECT nursery_id FROM nurseries WHERE nursery_id IS NOT NULL)
UNION ALL
SELECT 'market_ads' AS child_table, 'nursery_id' AS child_column, CAST(ad_id AS VARCHAR) AS row_key, CAST(nursery_id AS BIGINT) AS missing_value
FROM market_ads WHERE nursery_id IS NOT NULL AND nursery_id NOT IN (SELECT nursery_id FROM nurseries WHERE nursery_id IS NOT NULL)
UNION ALL
SELECT 'market_ad_views' AS child_table, 'nursery_id' AS child_column, CAST(view_id AS VARCHAR) AS row_key, CAST(nursery_id AS BIGINT) AS missing_value
FROM market_ad_views WHERE nursery_id IS NOT NULL AND nursery_id NOT IN (SELECT nursery_id FROM nurseries WHERE nursery_id IS NOT NULL)
UNION ALL
SELECT 'quotation_items' AS child_table, 'quotation_id' AS child_column, CAST(quotation_item_id AS VARCHAR) AS row_key, CAST(quotation_id AS BIGINT) AS missing_value
FROM quotation_items WHERE quotation_id IS NOT NULL AND quotation_id NOT IN (SELECT quotation_id FROM quotations WHERE quotation_id IS NOT NULL)
UNION ALL
SELECT 'nursery_orders' AS child_table, 'quotation_id' AS child_column, CAST(order_id AS VARCHAR) AS row_key, CAST(quotation_id AS BIGINT) AS missing_value
FROM nursery_orders WHERE quotation_id IS NOT NULL AND quotation_id NOT IN (SELECT quotation_id FROM quotations WHERE quotation_id IS NOT NULL)
UNION ALL
SELECT 'order_items' AS child_table, 'order_id' AS child_column, CAST(order_item_id AS VARCHAR) AS row_key, CAST(order_id AS BIGINT) AS missing_value
FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM nursery_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'quotations' AS child_table, 'converted_order_id' AS child_column, CAST(quotation_id AS VARCHAR) AS row_key, CAST(converted_order_id AS BIGINT) AS missing_value
FROM quotations WHERE converted_order_id IS NOT NULL AND converted_order_id NOT IN (SELECT order_id FROM nursery_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'payments' AS child_table, 'order_id' AS child_column, CAST(payment_id AS VARCHAR) AS row_key, CAST(order_id AS BIGINT) AS missing_value
FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM nursery_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'market_ad_views' AS child_table, 'ad_id' AS child_column, CAST(view_id AS VARCHAR) AS row_key, CAST(ad_id AS BIGINT) AS missing_value
FROM market_ad_views WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM market_ads WHERE ad_id IS NOT NULL)
UNION ALL
SELECT 'user_subscriptions' AS child_table, 'plan_id' AS child_column, CAST(user_subscription_id AS VARCHAR) AS row_key, CAST(plan_id AS BIGINT) AS missing_value
FROM user_subscriptions WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM subscription_plans WHERE plan_id IS NOT NULL)
UNION ALL
SELECT 'payments' AS child_table, 'user_subscription_id' AS child_column, CAST(payment_id AS VARCHAR) AS row_key, CAST(user_subscription_id AS BIGINT) AS missing_value
FROM payments WHERE user_subscription_id IS NOT NULL AND user_subscription_id NOT IN (SELECT user_subscription_id FROM user_subscriptions WHERE user_subscription_id IS NOT NULL)
) v
