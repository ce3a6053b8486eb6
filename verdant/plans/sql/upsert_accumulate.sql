-- Stored view counters plus one per logged view, stamped at 2026-07-01.
WITH d AS (SELECT ad_id, count(*) AS delta FROM market_ad_views GROUP BY ad_id)
SELECT coalesce(a.ad_id, d.ad_id) AS ad_id,
       CAST(coalesce(a.view_count, 0) + coalesce(d.delta, 0) AS BIGINT) AS value,
       CASE WHEN d.ad_id IS NOT NULL THEN TIMESTAMP '2026-07-01 00:00:00' ELSE a.updated_at END AS updated_at
FROM market_ads a FULL OUTER JOIN d ON d.ad_id = a.ad_id
