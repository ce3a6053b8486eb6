-- Accepted quotations linked to the earliest order naming them.
SELECT quotation_id, order_id, converted_at, 'CONVERTED' AS new_status FROM (
    SELECT o.quotation_id, o.order_id, o.created_at AS converted_at,
           row_number() OVER (PARTITION BY o.quotation_id ORDER BY o.created_at, o.order_id) AS rn
    FROM nursery_orders o JOIN quotations q ON q.quotation_id = o.quotation_id
    WHERE q.status = 'CUSTOMER_ACCEPTED'
) r WHERE rn = 1
