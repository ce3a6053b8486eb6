-- One current row per natural key, newest update winning.
SELECT nursery_id, plant_id, size_id, inventory_id, available_quantity, inventory_status,
       last_updated_at, versions
FROM (
    SELECT *, row_number() OVER (PARTITION BY nursery_id, plant_id, size_id
                                 ORDER BY last_updated_at DESC, inventory_id DESC) AS rn,
           count(*) OVER (PARTITION BY nursery_id, plant_id, size_id) AS versions
    FROM nursery_inventory
) r WHERE rn = 1
