-- Each subscription with its plan code and newest payment.
WITH ranked AS (
    SELECT user_subscription_id, payment_id, amount, payment_status,
           row_number() OVER (PARTITION BY user_subscription_id ORDER BY created_at DESC, payment_id DESC) AS rn
    FROM payments WHERE user_subscription_id IS NOT NULL
)
SELECT s.user_subscription_id, p.plan_code, r.payment_id, r.amount, r.payment_status
FROM user_subscriptions s
LEFT JOIN subscription_plans p ON p.plan_id = s.plan_id
LEFT JOIN ranked r ON r.user_subscription_id = s.user_subscription_id AND r.rn = 1
