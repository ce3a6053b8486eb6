-- One renewal per auto-renewing subscription as of 2026-01-15.
WITH r AS (
    SELECT s.user_subscription_id, s.billing_cycle, p.monthly_price, p.yearly_price,
           CASE WHEN s.end_date >= DATE '2026-01-15' THEN CAST(s.end_date + INTERVAL 1 DAY AS DATE)
                ELSE DATE '2026-01-15' END AS start_date
    FROM user_subscriptions s LEFT JOIN subscription_plans p ON p.plan_id = s.plan_id
    WHERE s.auto_renew AND s.end_date IS NOT NULL
)
SELECT user_subscription_id, start_date,
       CAST(start_date + to_months(CASE billing_cycle WHEN 'MONTHLY' THEN 1 WHEN 'SIX_MONTH' THEN 6
                                   WHEN 'YEARLY' THEN 12 WHEN 'ANNUAL' THEN 12 END) - INTERVAL 1 DAY AS DATE) AS end_date,
       CAST(CASE WHEN billing_cycle = 'YEARLY' THEN yearly_price ELSE monthly_price END AS DECIMAL(12,2)) AS price
FROM r
