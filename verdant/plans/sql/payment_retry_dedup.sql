-- One logical payment per gateway order id.
WITH ranked AS (
    SELECT provider_order_id, payment_id, payment_status,
           count(*) OVER (PARTITION BY provider_order_id) AS attempts,
           row_number() OVER (PARTITION BY provider_order_id
                              ORDER BY CASE WHEN payment_status = 'SUCCESS' THEN 0 ELSE 1 END,
                                       CASE WHEN payment_status = 'SUCCESS' THEN epoch_us(created_at) ELSE -epoch_us(created_at) END,
                                       payment_id) AS rn
    FROM payments WHERE provider_order_id IS NOT NULL
)
SELECT provider_order_id, attempts, payment_id AS kept_payment_id, payment_status AS final_status
FROM ranked WHERE rn = 1
