-- Numbered drafts for the requests without a fault, codes following the greatest of their day.
WITH r AS (
    SELECT DISTINCT ON (request_id) *, coalesce(quotation_type, 'CUSTOMER') AS kind FROM quotation_requests
), g AS (
    SELECT * FROM r
    WHERE kind IN ('CUSTOMER', 'INTERNAL') AND created_by_user_id IS NOT NULL
      AND NOT (kind = 'CUSTOMER' AND coalesce(trim(recipient_name), '') = '' AND coalesce(trim(recipient_mobile), '') = '')
      AND len(list_filter(coalesce(items, []), lambda i: i IS NULL OR i.plant_id IS NULL OR i.quantity IS NULL)) = 0
), used AS (
    SELECT substr(quotation_code, 5, 8) AS day, max(substr(quotation_code, 14)::BIGINT) AS number
    FROM quotations WHERE regexp_full_match(quotation_code, 'QUO-[0-9]{8}-[0-9]+') GROUP BY 1
), n AS (
    SELECT g.*, strftime(received_at, '%Y%m%d') AS day,
           row_number() OVER (PARTITION BY received_at::DATE ORDER BY received_at, request_id) AS place,
           row_number() OVER (ORDER BY received_at, request_id) AS overall
    FROM g
), c AS (
    SELECT n.*, place + coalesce(used.number, 0) AS number FROM n LEFT JOIN used USING (day)
)
SELECT request_id, (SELECT max(quotation_id) FROM quotations) + overall AS quotation_id,
       'QUO-' || day || '-' || CASE WHEN number > 9999 THEN number::VARCHAR ELSE lpad(number::VARCHAR, 4, '0') END
           AS quotation_code,
       kind || '_DRAFT' AS status, coalesce(len(items), 0) AS lines,
       CAST(coalesce(list_sum(list_transform(items, lambda i: round(coalesce(i.quantity * i.unit_price, 0), 2))), 0)
            AS DECIMAL(38,2)) AS total_amount
FROM c
