-- Six-month trials for approved owners without any subscription.
WITH owners AS (
    SELECT owner_user_id AS user_id, min(CAST(created_at AS DATE)) AS start_date
    FROM nurseries WHERE status = 'APPROVED' AND owner_user_id IS NOT NULL
    GROUP BY owner_user_id
)
SELECT o.user_id, (SELECT min(plan_id) FROM subscription_plans WHERE plan_code = 'TRIAL') AS plan_id,
       o.start_date,
       CAST(o.start_date + INTERVAL 6 MONTH - INTERVAL 1 DAY AS DATE) AS end_date,
       'ACTIVE' AS subscription_status
FROM owners o
WHERE o.user_id NOT IN (SELECT user_id FROM user_subscriptions WHERE user_id IS NOT NULL)
