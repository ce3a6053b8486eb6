WITH plan AS (
  SELECT user_id, plan_id FROM user_subscriptions
  WHERE subscription_status = 'ACTIVE' AND start_date <= DATE '2026-01-15'
    AND (end_date IS NULL OR end_date >= DATE '2026-01-15')
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_date DESC, user_subscription_id DESC) = 1),
counted AS (
  SELECT n.nursery_id, n.owner_user_id, count(DISTINCT q.assigned_manager_user_id) AS managers
  FROM nurseries n LEFT JOIN quotations q
    ON q.nursery_id = n.nursery_id AND q.deleted_at IS NULL AND q.created_at < TIMESTAMP '2026-01-16'
   AND q.assigned_manager_user_id IS DISTINCT FROM n.owner_user_id
  GROUP BY ALL)
SELECT nursery_id, managers, p.plan_id, s.max_managers AS manager_limit,
       coalesce(managers > s.max_managers, false) AS over
FROM counted c LEFT JOIN plan p ON p.user_id = c.owner_user_id LEFT JOIN subscription_plans s ON s.plan_id = p.plan_id
