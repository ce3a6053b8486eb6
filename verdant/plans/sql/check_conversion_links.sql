-- Converted quotations whose order link is missing or inconsistent.
SELECT DISTINCT * FROM (
    SELECT q.quotation_id, q.converted_order_id,
           CASE WHEN q.converted_order_id IS NULL THEN 'no_order'
                WHEN o.order_id IS NULL THEN 'order_missing'
                WHEN o.quotation_id IS NOT NULL AND o.quotation_id <> q.quotation_id THEN 'order_points_elsewhere'
           END AS reason
    FROM quotations q LEFT JOIN nursery_orders o ON o.order_id = q.converted_order_id
    WHERE q.status = 'CONVERTED'
) v WHERE reason IS NOT NULL
