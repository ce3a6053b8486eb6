-- One row per plan and allowed billing cycle, with typed limits.
WITH p AS (
    SELECT plan_id, monthly_price, yearly_price,
           CAST(json_extract(features, '$.max_managers') AS INTEGER) AS max_managers,
           CAST(json_extract(features, '$.max_ads_per_day') AS INTEGER) AS max_ads_per_day,
           CAST(json_extract(features, '$.cycles') AS VARCHAR[]) AS cycles
    FROM subscription_plans
), c AS (
    SELECT plan_id, monthly_price, yearly_price, max_managers, max_ads_per_day, unnest(cycles) AS billing_cycle
    FROM p WHERE cycles IS NOT NULL AND len(cycles) > 0
    UNION ALL
    SELECT plan_id, monthly_price, yearly_price, max_managers, max_ads_per_day, NULL
    FROM p WHERE cycles IS NULL OR len(cycles) = 0
)
SELECT plan_id, billing_cycle, max_managers, max_ads_per_day,
       CAST(CASE WHEN billing_cycle IS NULL THEN NULL
                 WHEN billing_cycle = 'YEARLY' THEN yearly_price ELSE monthly_price END AS DECIMAL(12,2)) AS price
FROM c
