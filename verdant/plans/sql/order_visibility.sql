-- Owners see their nursery's live orders, buyers their own.
SELECT DISTINCT user_id, order_id, route FROM (
    SELECT n.owner_user_id AS user_id, o.order_id, 'owner' AS route
    FROM nursery_orders o JOIN nurseries n ON n.nursery_id = coalesce(o.nursery_id, o.seller_nursery_id)
    WHERE o.deleted_at IS NULL AND n.owner_user_id IS NOT NULL
    UNION ALL
    SELECT buyer_user_id, order_id, 'buyer' FROM nursery_orders
    WHERE deleted_at IS NULL AND buyer_user_id IS NOT NULL
) r
