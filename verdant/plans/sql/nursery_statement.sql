WITH sold AS (
  SELECT *, coalesce(nursery_id, seller_nursery_id) AS seller_id FROM nursery_orders
  WHERE coalesce(nursery_id, seller_nursery_id) IS NOT NULL),
entries AS (
  SELECT seller_id, date_trunc('month', order_date)::DATE AS month, coalesce(total_amount, 0) AS billed, 0 AS received
  FROM sold WHERE deleted_at IS NULL AND order_status IN ('LOADED', 'PARTIALLY_FULFILLED', 'COMPLETED')
  UNION ALL
  SELECT seller_id, date_trunc('month', coalesce(payment_date, p.created_at))::DATE, 0, amount
  FROM payments p JOIN sold USING (order_id) WHERE payment_for = 'ORDER' AND payment_status = 'SUCCESS'),
months AS (
  SELECT seller_id, unnest(generate_series(min(month)::TIMESTAMP, TIMESTAMP '2026-06-01', INTERVAL 1 MONTH))::DATE AS month
  FROM entries GROUP BY seller_id)
SELECT seller_id, month, coalesce(sum(billed), 0)::DECIMAL(38,2) AS billed,
       coalesce(sum(received), 0)::DECIMAL(38,2) AS received,
       (sum(coalesce(sum(billed), 0) - coalesce(sum(received), 0))
          OVER (PARTITION BY seller_id ORDER BY month))::DECIMAL(38,2) AS balance
FROM months LEFT JOIN entries USING (seller_id, month) GROUP BY seller_id, month
