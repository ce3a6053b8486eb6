-- Each order's total recomputed from its lines (loaded quantity where short).
WITH lines AS (
    SELECT order_id,
           sum(coalesce(round(CAST(CASE WHEN loaded_quantity IS NOT NULL AND loaded_quantity < quantity
                                        THEN loaded_quantity ELSE quantity END AS DECIMAL(38,2))
                              * CAST(unit_price AS DECIMAL(38,2)), 2), 0)) AS line_total
    FROM order_items GROUP BY order_id
)
SELECT o.order_id,
       CAST(coalesce(l.line_total, 0) AS DECIMAL(38,2)) AS computed_total,
       o.total_amount AS stored_total,
       CAST(coalesce(l.line_total, 0) - o.total_amount AS DECIMAL(38,2)) AS drift
FROM nursery_orders o LEFT JOIN lines l ON l.order_id = o.order_id
