WITH stock AS (
  SELECT nursery_id AS seller_id, plant_id, size_id, greatest(available_quantity, 0) AS stock FROM nursery_inventory
  QUALIFY row_number() OVER (PARTITION BY nursery_id, plant_id, size_id
                             ORDER BY last_updated_at DESC, inventory_id DESC) = 1),
lines AS (
  SELECT order_item_id, coalesce(o.nursery_id, o.seller_nursery_id) AS seller_id, i.plant_id, i.size_id,
         greatest(i.quantity, 0) AS q, o.order_date, o.order_id
  FROM order_items i JOIN nursery_orders o USING (order_id)
  WHERE i.loaded_quantity IS NULL AND o.deleted_at IS NULL AND o.order_status IN ('PENDING', 'CONFIRMED', 'LOADING')),
queued AS (
  SELECT l.*, coalesce(s.stock, 0) AS stock,
         sum(q) OVER (PARTITION BY l.seller_id, l.plant_id, l.size_id ORDER BY order_date, order_id, order_item_id) - q AS before
  FROM lines l LEFT JOIN stock s USING (seller_id, plant_id, size_id))
SELECT order_item_id, seller_id, least(q, greatest(stock - before, 0))::DECIMAL(12,2) AS allocated,
       (q - least(q, greatest(stock - before, 0)))::DECIMAL(12,2) AS short
FROM queued
