-- Quantity-weighted price quartiles of every plant and size, month by month.
WITH s AS (
    SELECT i.plant_id, i.size_id, date_trunc('month', o.order_date)::DATE AS month,
           coalesce(o.nursery_id, o.seller_nursery_id) AS seller, i.unit_price, i.quantity
    FROM order_items i JOIN nursery_orders o USING (order_id)
    WHERE i.plant_id IS NOT NULL AND i.size_id IS NOT NULL AND i.unit_price > 0 AND i.quantity > 0
      AND o.deleted_at IS NULL AND o.order_status IN ('LOADED', 'PARTIALLY_FULFILLED', 'COMPLETED')
), c AS (
    SELECT *, sum(quantity) OVER (PARTITION BY plant_id, size_id, month ORDER BY unit_price
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS below,
           sum(quantity) OVER (PARTITION BY plant_id, size_id, month) AS everything
    FROM s
), g AS (
    SELECT plant_id, size_id, month, count(DISTINCT seller) AS sellers, CAST(sum(quantity) AS DECIMAL(38,2)) AS quantity,
           min(unit_price) FILTER (below * 100 >= everything * 25) AS low,
           min(unit_price) FILTER (below * 100 >= everything * 50) AS middle,
           min(unit_price) FILTER (below * 100 >= everything * 75) AS high
    FROM c GROUP BY 1, 2, 3
)
SELECT g.*, g.middle::DOUBLE / b.middle::DOUBLE - 1 AS change
FROM g LEFT JOIN g b ON b.plant_id = g.plant_id AND b.size_id = g.size_id AND b.month + INTERVAL 1 MONTH = g.month
