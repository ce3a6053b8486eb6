-- Managers are entitled while the owner holds an ACTIVE subscription ending 2026-01-15 or later.
SELECT n.nursery_id, n.owner_user_id,
       coalesce(e.ok, false) AS entitled,
       CASE WHEN coalesce(e.ok, false) THEN NULL ELSE 'subscription_required' END AS reason
FROM nurseries n
LEFT JOIN (SELECT DISTINCT user_id, true AS ok FROM user_subscriptions
           WHERE subscription_status = 'ACTIVE' AND (end_date IS NULL OR end_date >= DATE '2026-01-15')) e
       ON e.user_id = n.owner_user_id
