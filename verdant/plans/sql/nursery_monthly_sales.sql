-- Completed sales per seller nursery and month.
WITH lines AS (
    SELECT order_id,
           sum(coalesce(round(CAST(CASE WHEN loaded_quantity IS NOT NULL AND loaded_quantity < quantity
                                        THEN loaded_quantity ELSE quantity END AS DECIMAL(38,2))
                              * CAST(unit_price AS DECIMAL(38,2)), 2), 0)) AS line_total
    FROM order_items GROUP BY order_id
), done AS (
    SELECT o.order_id, coalesce(o.nursery_id, o.seller_nursery_id) AS seller_id,
           CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.buyer_user_id
    FROM nursery_orders o
    WHERE o.order_status IN ('COMPLETED', 'PARTIALLY_FULFILLED') AND o.deleted_at IS NULL
      AND coalesce(o.nursery_id, o.seller_nursery_id) IS NOT NULL
)
SELECT d.seller_id, d.month, count(*) AS orders,
       CAST(sum(coalesce(l.line_total, 0)) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT d.buyer_user_id) AS buyers
FROM done d LEFT JOIN lines l ON l.order_id = d.order_id
GROUP BY d.seller_id, d.month
