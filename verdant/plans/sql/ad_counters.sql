-- Views per ad: each viewing nursery once, each anonymous view once.
WITH c AS (
    SELECT ad_id,
           count(DISTINCT nursery_id) + count(DISTINCT CASE WHEN nursery_id IS NULL THEN view_id END) AS views
    FROM market_ad_views GROUP BY ad_id
)
SELECT a.ad_id, CAST(coalesce(c.views, 0) AS BIGINT) AS views
FROM market_ads a LEFT JOIN c ON c.ad_id = a.ad_id
