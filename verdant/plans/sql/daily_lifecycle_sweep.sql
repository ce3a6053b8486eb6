-- Expiries due at 2026-03-01.
SELECT 'quotation' AS entity, quotation_id AS entity_id, status AS old_status, 'EXPIRED' AS new_status
FROM quotations
WHERE upper(trim(status)) = 'CUSTOMER_SENT' AND valid_until < TIMESTAMP '2026-03-01 00:00:00' AND deleted_at IS NULL
UNION ALL
SELECT 'ad', ad_id, status, 'EXPIRED' FROM market_ads
WHERE upper(trim(status)) = 'PUBLISHED' AND published_at + INTERVAL 30 DAY < TIMESTAMP '2026-03-01 00:00:00'
UNION ALL
SELECT 'subscription', user_subscription_id, subscription_status, 'EXPIRED' FROM user_subscriptions
WHERE upper(trim(subscription_status)) = 'ACTIVE' AND end_date < DATE '2026-03-01'
