-- Quotations, orders, ads and distinct views received per nursery.
SELECT n.nursery_id,
       (SELECT count(*) FROM quotations q WHERE q.nursery_id = n.nursery_id) AS quotations,
       (SELECT count(*) FROM nursery_orders o WHERE coalesce(o.nursery_id, o.seller_nursery_id) = n.nursery_id) AS orders,
       (SELECT count(*) FROM market_ads a WHERE a.nursery_id = n.nursery_id) AS ads,
       (SELECT count(DISTINCT v.view_id) FROM market_ad_views v JOIN market_ads a ON a.ad_id = v.ad_id
         WHERE a.nursery_id = n.nursery_id) AS views
FROM nurseries n
