-- Users with more than one subscription exactly ACTIVE.
SELECT user_id, count(*) AS count, list_sort(list(user_subscription_id)) AS subscription_ids
FROM user_subscriptions WHERE subscription_status = 'ACTIVE'
GROUP BY user_id HAVING count(*) > 1
