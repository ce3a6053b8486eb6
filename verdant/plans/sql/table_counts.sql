-- Row count of every marketplace table in one row.
SELECT (SELECT count(*) FROM subscription_plans) AS subscription_plans,
       (SELECT count(*) FROM nurseries) AS nurseries,
       (SELECT count(*) FROM nursery_inventory) AS nursery_inventory,
       (SELECT count(*) FROM quotations) AS quotations,
       (SELECT count(*) FROM quotation_items) AS quotation_items,
       (SELECT count(*) FROM nursery_orders) AS nursery_orders,
       (SELECT count(*) FROM order_items) AS order_items,
       (SELECT count(*) FROM market_ads) AS market_ads,
       (SELECT count(*) FROM market_ad_views) AS market_ad_views,
       (SELECT count(*) FROM driver_pings) AS driver_pings,
       (SELECT count(*) FROM user_subscriptions) AS user_subscriptions,
       (SELECT count(*) FROM payments) AS payments
