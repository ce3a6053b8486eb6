-- PAY-YYYYMMDD-NNNN numbered by creation order within each day, never truncated.
SELECT payment_id,
       'PAY-' || strftime(created_at, '%Y%m%d') || '-' ||
       CASE WHEN length(CAST(n AS VARCHAR)) >= 4 THEN CAST(n AS VARCHAR) ELSE lpad(CAST(n AS VARCHAR), 4, '0') END AS code
FROM (
    SELECT payment_id, created_at,
           row_number() OVER (PARTITION BY CAST(created_at AS DATE) ORDER BY created_at, payment_id) AS n
    FROM payments
) r
