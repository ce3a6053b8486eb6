-- Applications pending at the sweep time: nurseries lapse after seven days, drivers after three.
WITH p AS (
    SELECT 'nursery' AS entity, nursery_id AS entity_id, created_at AS submitted_at, 7 AS days
    FROM nurseries WHERE upper(trim(status)) = 'PENDING' AND deleted_at IS NULL
    UNION ALL
    SELECT 'driver', user_id, applied_at, 3
    FROM users WHERE upper(trim(approval_status)) = 'PENDING' AND deleted_at IS NULL
)
SELECT entity, entity_id, submitted_at, submitted_at + to_days(days) AS lapses_at,
       submitted_at + to_days(days) <= TIMESTAMP '2026-03-01 00:00:00' AS lapsed
FROM p WHERE submitted_at <= TIMESTAMP '2026-03-01 00:00:00'
