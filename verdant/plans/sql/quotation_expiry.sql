-- Effective quotation status at 2025-09-01.
SELECT quotation_id, status,
       CASE WHEN (status = 'CUSTOMER_SENT' AND valid_until IS NOT NULL
                  AND valid_until < TIMESTAMP '2025-09-01 00:00:00') OR status = 'EXPIRED'
            THEN 'EXPIRED' ELSE status END AS effective_status
FROM quotations
