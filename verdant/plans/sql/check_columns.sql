-- Values outside their allowed set, and missing required values.
SELECT DISTINCT table_name, rule, row_key FROM (
    SELECT 'quotations' AS table_name, 'enum:status' AS rule, CAST(quotation_id AS VARCHAR) AS row_key FROM quotations
    WHERE status NOT IN ('CUSTOMER_DRAFT','CUSTOMER_SENT','CUSTOMER_ACCEPTED','CUSTOMER_REJECTED','CONVERTED','EXPIRED','INTERNAL_DRAFT')
    UNION ALL
    SELECT 'quotations', 'enum:quotation_type', CAST(quotation_id AS VARCHAR) FROM quotations
    WHERE quotation_type NOT IN ('CUSTOMER','INTERNAL')
    UNION ALL
    SELECT 'quotations', 'required:nursery_id', CAST(quotation_id AS VARCHAR) FROM quotations WHERE nursery_id IS NULL
    UNION ALL
    SELECT 'nursery_orders', 'enum:order_status', CAST(order_id AS VARCHAR) FROM nursery_orders
    WHERE order_status NOT IN ('PENDING','CONFIRMED','LOADING','LOADED','PARTIALLY_FULFILLED','COMPLETED','CANCELLED')
    UNION ALL
    SELECT 'market_ads', 'enum:status', CAST(ad_id AS VARCHAR) FROM market_ads
    WHERE status NOT IN ('DRAFT','PUBLISHED','PAUSED','EXPIRED','ARCHIVED')
    UNION ALL
    SELECT 'payments', 'enum:payment_status', CAST(payment_id AS VARCHAR) FROM payments
    WHERE payment_status NOT IN ('SUCCESS','PENDING','FAILED','REFUNDED')
    UNION ALL
    SELECT 'user_subscriptions', 'enum:billing_cycle', CAST(user_subscription_id AS VARCHAR) FROM user_subscriptions
    WHERE billing_cycle NOT IN ('MONTHLY','SIX_MONTH','YEARLY')
) v
