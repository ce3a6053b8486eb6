-- Pending payments captured by the earliest success response of their gateway order.
WITH cap AS (
    SELECT provider_order_id, min(updated_at) AS captured_at
    FROM payments
    WHERE provider_order_id IS NOT NULL AND contains(raw_response, '"status": "success"')
    GROUP BY provider_order_id
)
SELECT p.payment_id, 'SUCCESS' AS new_status, c.captured_at AS payment_date
FROM payments p JOIN cap c ON c.provider_order_id = p.provider_order_id
WHERE p.payment_status = 'PENDING'
