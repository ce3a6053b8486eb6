-- Daily ad posts per nursery against the owner's plan limit that day.
WITH posts AS (
    SELECT nursery_id, CAST(created_at AS DATE) AS day, count(*) AS posts
    FROM market_ads GROUP BY nursery_id, CAST(created_at AS DATE)
), cover AS (
    SELECT p.nursery_id, p.day, s.plan_id,
           row_number() OVER (PARTITION BY p.nursery_id, p.day
                              ORDER BY s.start_date DESC, s.user_subscription_id DESC) AS rn
    FROM posts p
    JOIN nurseries n ON n.nursery_id = p.nursery_id
    JOIN user_subscriptions s ON s.user_id = n.owner_user_id
    WHERE s.subscription_status = 'ACTIVE' AND s.start_date <= p.day
      AND (s.end_date IS NULL OR p.day <= s.end_date)
)
SELECT p.nursery_id, p.day, p.posts, c.plan_id,
       CAST(json_extract(sp.features, '$.max_ads_per_day') AS INTEGER) AS "limit",
       coalesce(p.posts > CAST(json_extract(sp.features, '$.max_ads_per_day') AS INTEGER), false) AS over
FROM posts p
LEFT JOIN cover c ON c.nursery_id = p.nursery_id AND c.day = p.day AND c.rn = 1
LEFT JOIN subscription_plans sp ON sp.plan_id = c.plan_id
