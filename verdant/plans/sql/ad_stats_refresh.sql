-- Refreshed view counter against the stored one.
WITH c AS (
    SELECT ad_id,
           count(DISTINCT nursery_id) + count(DISTINCT CASE WHEN nursery_id IS NULL THEN view_id END) AS views
    FROM market_ad_views GROUP BY ad_id
)
SELECT a.ad_id, CAST(coalesce(c.views, 0) AS BIGINT) AS view_count,
       a.view_count AS stored_view_count,
       coalesce(c.views, 0) <> a.view_count AS changed
FROM market_ads a LEFT JOIN c ON c.ad_id = a.ad_id
