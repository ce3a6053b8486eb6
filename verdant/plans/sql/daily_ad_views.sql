-- Distinct views, viewers and anonymous views per ad and day.
SELECT ad_id, CAST(viewed_at AS DATE) AS day,
       count(DISTINCT view_id) AS views,
       count(DISTINCT nursery_id) AS viewers,
       count(DISTINCT CASE WHEN nursery_id IS NULL THEN view_id END) AS anonymous
FROM market_ad_views
GROUP BY ad_id, CAST(viewed_at AS DATE)
