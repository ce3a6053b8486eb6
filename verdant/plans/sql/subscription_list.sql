-- ACTIVE subscriptions whose code or plan name contains 'sub-00001'.
SELECT s.user_subscription_id, s.user_id, p.plan_name, s.subscription_status, s.start_date, s.end_date
FROM user_subscriptions s LEFT JOIN subscription_plans p ON p.plan_id = s.plan_id
WHERE s.subscription_status = 'ACTIVE'
  AND (coalesce(contains(lower(s.subscription_code), 'sub-00001'), false)
       OR coalesce(contains(lower(p.plan_name), 'sub-00001'), false))
