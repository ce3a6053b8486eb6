-- Monthly revenue per plan from successful subscription payments; payments of
-- unknown subscriptions are kept under a null plan.
SELECT s.plan_id, pl.plan_code,
       CAST(date_trunc('month', coalesce(p.payment_date, p.created_at)) AS DATE) AS month,
       count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(38, 2)) AS revenue,
       count(DISTINCT p.payer_user_id) AS paying_users
FROM payments p
LEFT JOIN user_subscriptions s ON s.user_subscription_id = p.user_subscription_id
LEFT JOIN subscription_plans pl ON pl.plan_id = s.plan_id
WHERE p.payment_for = 'SUBSCRIPTION' AND p.payment_status = 'SUCCESS'
GROUP BY s.plan_id, pl.plan_code, CAST(date_trunc('month', coalesce(p.payment_date, p.created_at)) AS DATE)
