-- Each distinct view once.
SELECT DISTINCT view_id, ad_id, nursery_id, viewed_at FROM market_ad_views
