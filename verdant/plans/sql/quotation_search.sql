-- Live quotations matching 'nair', CUSTOMER_SENT, 1000..50000, created 2025-03-01..2025-06-30.
SELECT quotation_id, quotation_code, status, total_amount, created_at
FROM quotations
WHERE deleted_at IS NULL
  AND (coalesce(contains(lower(recipient_name), 'nair'), false) OR coalesce(contains(lower(quotation_code), 'nair'), false))
  AND status = 'CUSTOMER_SENT'
  AND total_amount BETWEEN 1000.00 AND 50000.00
  AND created_at >= TIMESTAMP '2025-03-01 00:00:00' AND created_at < TIMESTAMP '2025-07-01 00:00:00'
