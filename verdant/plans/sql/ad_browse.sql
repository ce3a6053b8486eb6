-- Published ads still listed on 2026-01-01 that mention 'mango'.
SELECT ad_id, title, nursery_id, price_per_unit, published_at
FROM market_ads
WHERE status = 'PUBLISHED'
  AND published_at + INTERVAL 30 DAY >= TIMESTAMP '2026-01-01 00:00:00'
  AND (coalesce(contains(lower(title), 'mango'), false)
       OR coalesce(contains(lower(description), 'mango'), false)
       OR coalesce(contains(lower(plant_name), 'mango'), false))
