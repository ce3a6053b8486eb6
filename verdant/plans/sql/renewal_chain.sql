-- Renewal periods folded one at a time up to 2026-12-31.
WITH RECURSIVE chain AS (
    SELECT user_subscription_id,
           CASE billing_cycle WHEN 'MONTHLY' THEN 1 WHEN 'SIX_MONTH' THEN 6
                              WHEN 'YEARLY' THEN 12 WHEN 'ANNUAL' THEN 12 END AS m,
           0 AS n, end_date AS start_date, end_date
    FROM user_subscriptions
    WHERE auto_renew AND subscription_status = 'ACTIVE' AND end_date IS NOT NULL
      AND billing_cycle IN ('MONTHLY', 'SIX_MONTH', 'YEARLY', 'ANNUAL')
    UNION ALL
    SELECT user_subscription_id, m, n + 1,
           CAST(end_date + INTERVAL 1 DAY AS DATE),
           CAST(CAST(end_date + INTERVAL 1 DAY AS DATE) + to_months(m) - INTERVAL 1 DAY AS DATE)
    FROM chain
    WHERE CAST(end_date + INTERVAL 1 DAY AS DATE) <= DATE '2026-12-31'
)
SELECT user_subscription_id, CAST(n AS INTEGER) AS n, start_date, end_date FROM chain WHERE n > 0
