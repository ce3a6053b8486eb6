-- Lines, stored total and successful payments of every order, with a flag.
WITH lines AS (
    SELECT order_id, count(*) AS line_count,
           sum(coalesce(round(CAST(CASE WHEN loaded_quantity IS NOT NULL AND loaded_quantity < quantity
                                        THEN loaded_quantity ELSE quantity END AS DECIMAL(38,2))
                              * CAST(unit_price AS DECIMAL(38,2)), 2), 0)) AS line_total
    FROM order_items GROUP BY order_id
), paid AS (
    SELECT order_id, sum(amount) AS paid
    FROM payments
    WHERE payment_for = 'ORDER' AND payment_status = 'SUCCESS' AND order_id IS NOT NULL
    GROUP BY order_id
), base AS (
    SELECT o.order_id,
           CAST(coalesce(l.line_total, 0) AS DECIMAL(38,2)) AS line_total,
           o.total_amount AS stored_total,
           CAST(coalesce(l.line_total, 0) - o.total_amount AS DECIMAL(38,2)) AS drift,
           CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid,
           CAST(coalesce(l.line_total, 0) - coalesce(p.paid, 0) AS DECIMAL(38,2)) AS balance,
           coalesce(l.line_count, 0) AS line_count
    FROM nursery_orders o
    LEFT JOIN lines l ON l.order_id = o.order_id
    LEFT JOIN paid p ON p.order_id = o.order_id
)
SELECT order_id, line_total, stored_total, drift, paid, balance,
       CASE WHEN line_count = 0 THEN 'NO_LINES'
            WHEN drift IS NULL OR drift <> 0 THEN 'DRIFT'
            WHEN balance > 0 THEN 'UNPAID'
            ELSE 'OK' END AS status_flag
FROM base
