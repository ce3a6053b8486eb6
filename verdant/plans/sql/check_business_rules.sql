-- Rule breaks the schema does not enforce.
SELECT DISTINCT rule, row_key FROM (
    SELECT 'max_photos' AS rule, CAST(ad_id AS VARCHAR) AS row_key FROM market_ads
    WHERE json_array_length(photos) > 10
    UNION ALL
    SELECT 'one_active_subscription', CAST(user_id AS VARCHAR) FROM user_subscriptions
    WHERE subscription_status = 'ACTIVE' GROUP BY user_id HAVING count(*) > 1
    UNION ALL
    SELECT 'customer_recipient', CAST(quotation_id AS VARCHAR) FROM quotations
    WHERE quotation_type = 'CUSTOMER' AND (recipient_name IS NULL OR trim(recipient_name) = '')
    UNION ALL
    SELECT 'payment_method', CAST(payment_id AS VARCHAR) FROM payments
    WHERE payment_method IS NOT NULL
      AND payment_method NOT IN ('UPI','CARD','CASH','BANK_TRANSFER','NET_BANKING','WALLET','COD','CHEQUE','OTHER')
) v
