-- Every driver's approval, right to drive on 2026-07-01, trips before it and those driven without permission.
WITH u AS (
    SELECT DISTINCT ON (driver_id) * FROM users WHERE driver_id IS NOT NULL ORDER BY driver_id, user_id
), t AS (
    SELECT driver_id, dispatch_id, min(recorded_at) AS began FROM driver_pings
    WHERE driver_id IS NOT NULL AND dispatch_id IS NOT NULL GROUP BY 1, 2
), f AS (
    SELECT t.driver_id, count(*) AS trips,
           count(*) FILTER (NOT coalesce(u.approval_status = 'APPROVED' AND u.approved_at <= t.began
                                         AND u.license_expiry_date >= t.began::DATE, false)) AS forbidden_trips
    FROM t LEFT JOIN u USING (driver_id) WHERE t.began < TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1
), d AS (
    SELECT driver_id FROM u UNION SELECT driver_id FROM driver_pings WHERE driver_id IS NOT NULL
)
SELECT d.driver_id,
       CASE WHEN u.approval_status = 'PENDING' AND u.applied_at < TIMESTAMP '2026-06-28 00:00:00' THEN 'LAPSED'
            ELSE u.approval_status END AS approval,
       coalesce(u.deleted_at IS NULL AND u.approval_status = 'APPROVED'
                AND u.license_expiry_date >= DATE '2026-07-01', false) AS may_drive,
       coalesce(f.trips, 0) AS trips, coalesce(f.forbidden_trips, 0) AS forbidden_trips
FROM d LEFT JOIN u USING (driver_id) LEFT JOIN f USING (driver_id)
