WITH seen AS (
  SELECT DISTINCT nursery_id, ad_id FROM market_ad_views
  WHERE nursery_id IS NOT NULL AND viewed_at < TIMESTAMP '2026-05-29'),
interest AS (
  SELECT s.nursery_id, a.plant_id, count(*) AS interest
  FROM seen s JOIN market_ads a USING (ad_id) WHERE a.plant_id IS NOT NULL GROUP BY ALL)
SELECT i.nursery_id, a.ad_id,
       (row_number() OVER (PARTITION BY i.nursery_id ORDER BY interest DESC, published_at DESC, a.ad_id))::INT AS position,
       interest
FROM interest i JOIN market_ads a USING (plant_id)
WHERE a.status = 'PUBLISHED' AND a.published_at <= TIMESTAMP '2026-05-29'
  AND TIMESTAMP '2026-05-29' <= a.published_at + INTERVAL 30 DAY AND a.nursery_id <> i.nursery_id
  AND NOT EXISTS (FROM seen s WHERE s.nursery_id = i.nursery_id AND s.ad_id = a.ad_id)
QUALIFY position <= 10
