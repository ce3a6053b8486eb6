-- Views per ad seen in the log: each viewing nursery once, each anonymous view once.
SELECT ad_id,
       count(DISTINCT nursery_id) + count(DISTINCT CASE WHEN nursery_id IS NULL THEN view_id END) AS views
FROM market_ad_views GROUP BY ad_id
