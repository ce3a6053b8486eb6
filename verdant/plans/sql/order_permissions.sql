-- Allowed order actions per role in the current (exact) status.
SELECT order_id, order_status,
       coalesce(order_status IN ('PENDING', 'CONFIRMED', 'LOADING'), false) AS staff_edit_lines,
       coalesce(order_status IN ('PENDING', 'CONFIRMED', 'LOADING'), false) AS staff_cancel,
       coalesce(order_status = 'PENDING' AND buyer_user_id IS NOT NULL, false) AS buyer_cancel,
       coalesce(order_status = 'PENDING', false) AS "delete",
       coalesce(order_status IN ('PENDING', 'CONFIRMED', 'LOADING', 'LOADED', 'PARTIALLY_FULFILLED'), false) AS assign
FROM nursery_orders
