-- Current stock per plant and size, with per-plant subtotals.
WITH cur AS (
    SELECT nursery_id, plant_id, size_id, greatest(available_quantity, 0) AS q FROM (
        SELECT *, row_number() OVER (PARTITION BY nursery_id, plant_id, size_id
                                     ORDER BY last_updated_at DESC, inventory_id DESC) AS rn
        FROM nursery_inventory) r
    WHERE rn = 1
)
SELECT plant_id, size_id, CAST(sum(q) AS BIGINT) AS available,
       count(DISTINCT CASE WHEN q > 0 THEN nursery_id END) AS nurseries
FROM cur GROUP BY plant_id, size_id
UNION ALL
SELECT plant_id, NULL, CAST(sum(q) AS BIGINT), count(DISTINCT CASE WHEN q > 0 THEN nursery_id END)
FROM cur GROUP BY plant_id
