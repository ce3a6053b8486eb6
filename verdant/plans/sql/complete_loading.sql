-- Orders exactly LOADING: PARTIALLY_FULFILLED with a recomputed total when a
-- line was loaded short, else LOADED with the stored total.
WITH lines AS (
    SELECT order_id,
           bool_or(loaded_quantity IS NOT NULL AND loaded_quantity < quantity) AS any_short,
           sum(coalesce(round(CAST(CASE WHEN loaded_quantity IS NOT NULL AND loaded_quantity < quantity
                                        THEN loaded_quantity ELSE quantity END AS DECIMAL(38,2))
                              * CAST(unit_price AS DECIMAL(38,2)), 2), 0)) AS line_total
    FROM order_items GROUP BY order_id
)
SELECT o.order_id,
       CASE WHEN coalesce(l.any_short, false) THEN 'PARTIALLY_FULFILLED' ELSE 'LOADED' END AS new_status,
       CAST(CASE WHEN coalesce(l.any_short, false) THEN l.line_total ELSE o.total_amount END AS DECIMAL(38,2)) AS new_total
FROM nursery_orders o LEFT JOIN lines l ON l.order_id = o.order_id
WHERE o.order_status = 'LOADING'
