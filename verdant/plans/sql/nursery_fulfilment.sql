-- Ordered against loaded quantity per seller nursery and month of orders whose loading finished.
WITH lines AS (
    SELECT order_id,
           sum(quantity) AS ordered,
           sum(CASE WHEN loaded_quantity IS NOT NULL AND loaded_quantity < quantity
                    THEN loaded_quantity ELSE quantity END) AS loaded,
           count(*) FILTER (WHERE loaded_quantity IS NOT NULL AND loaded_quantity < quantity) AS short_lines
    FROM order_items GROUP BY order_id
), done AS (
    SELECT order_id, coalesce(nursery_id, seller_nursery_id) AS seller_id,
           CAST(date_trunc('month', order_date) AS DATE) AS month, order_status
    FROM nursery_orders
    WHERE order_status IN ('LOADED', 'PARTIALLY_FULFILLED', 'COMPLETED') AND deleted_at IS NULL
      AND coalesce(nursery_id, seller_nursery_id) IS NOT NULL
), agg AS (
    SELECT d.seller_id, d.month, count(*) AS orders,
           count(*) FILTER (WHERE d.order_status = 'PARTIALLY_FULFILLED') AS partial_orders,
           CAST(coalesce(sum(l.short_lines), 0) AS BIGINT) AS short_lines,
           CAST(coalesce(sum(l.ordered), 0) AS DECIMAL(38, 2)) AS ordered_quantity,
           CAST(coalesce(sum(l.loaded), 0) AS DECIMAL(38, 2)) AS loaded_quantity
    FROM done d LEFT JOIN lines l ON l.order_id = d.order_id
    GROUP BY d.seller_id, d.month
)
SELECT *, CASE WHEN ordered_quantity <> 0
               THEN CAST(loaded_quantity AS DOUBLE) / CAST(ordered_quantity AS DOUBLE) END AS fill_rate
FROM agg
