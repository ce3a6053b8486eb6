-- Quotations with the names they refer to and their lines in order of id.
SELECT q.quotation_id,
       (SELECT min(n.nursery_name) FROM nurseries n WHERE n.nursery_id = q.nursery_id) AS nursery_name,
       (SELECT min(o.order_code) FROM nursery_orders o WHERE o.order_id = q.converted_order_id) AS order_code,
       (SELECT count(*) FROM quotation_items i WHERE i.quotation_id = q.quotation_id) AS line_count,
       coalesce((SELECT list(row(i.quotation_item_id, i.plant_id, i.quantity, i.unit_price) ORDER BY i.quotation_item_id)
                 FROM quotation_items i WHERE i.quotation_id = q.quotation_id), []) AS lines
FROM quotations q
