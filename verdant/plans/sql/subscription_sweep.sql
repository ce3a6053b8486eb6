-- Sweep of ACTIVE subscriptions on 2026-01-15.
SELECT * FROM (
    SELECT s.user_subscription_id,
           s.end_date < DATE '2026-01-15' AS expire,
           s.end_date < DATE '2026-01-15' AND coalesce(s.auto_renew, false) AS renew,
           coalesce(p.plan_code = 'TRIAL' AND date_diff('day', DATE '2026-01-15', s.end_date) BETWEEN 0 AND 30, false) AS trial_ending
    FROM user_subscriptions s LEFT JOIN subscription_plans p ON p.plan_id = s.plan_id
    WHERE s.subscription_status = 'ACTIVE' AND s.end_date IS NOT NULL
) t WHERE expire OR renew OR trial_ending
