-- Current stock rows stale for 90 days before 2026-07-01 or negative.
SELECT inventory_id, stale, negative FROM (
    SELECT inventory_id,
           last_updated_at < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY AS stale,
           available_quantity < 0 AS negative
    FROM (
        SELECT *, row_number() OVER (PARTITION BY nursery_id, plant_id, size_id
                                     ORDER BY last_updated_at DESC, inventory_id DESC) AS rn
        FROM nursery_inventory) r
    WHERE rn = 1
) t WHERE stale OR negative
