-- Customer quotations per nursery and creation month through the funnel.
WITH q AS (
    SELECT nursery_id, CAST(date_trunc('month', created_at) AS DATE) AS month, sent_at,
           CASE WHEN upper(trim(status)) = 'SENT' THEN 'CUSTOMER_SENT' ELSE upper(trim(status)) END AS s
    FROM quotations
    WHERE quotation_type = 'CUSTOMER' AND deleted_at IS NULL AND nursery_id IS NOT NULL
)
SELECT nursery_id, month, count(*) AS created, count(sent_at) AS sent,
       count(*) FILTER (WHERE s IN ('CUSTOMER_ACCEPTED', 'CONVERTED')) AS accepted,
       count(*) FILTER (WHERE s = 'CUSTOMER_REJECTED') AS rejected,
       count(*) FILTER (WHERE s = 'CONVERTED') AS converted
FROM q GROUP BY nursery_id, month
