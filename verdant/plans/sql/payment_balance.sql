-- Successful order payments against each order's stored total.
WITH paid AS (
    SELECT order_id, sum(amount) AS paid, count(*) AS payments
    FROM payments
    WHERE payment_for = 'ORDER' AND payment_status = 'SUCCESS' AND order_id IS NOT NULL
    GROUP BY order_id
)
SELECT o.order_id,
       o.total_amount AS total,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
       CAST(o.total_amount - coalesce(p.paid, 0) AS DECIMAL(38,2)) AS outstanding
FROM nursery_orders o LEFT JOIN paid p ON p.order_id = o.order_id
