WITH changes AS (
  SELECT quotation_id, changed_at, row_number() OVER (PARTITION BY quotation_id ORDER BY changed_at, log_id) AS n,
         upper(trim(json_extract_string(new_data, '$.status'))) AS status
  FROM quotation_logs),

running AS (
  SELECT *, max(CASE WHEN status = 'CUSTOMER_SENT' THEN changed_at END)
              OVER (PARTITION BY quotation_id ORDER BY n) AS sent FROM changes),
answered AS (
  SELECT * FROM running WHERE status IN ('CUSTOMER_ACCEPTED', 'CUSTOMER_REJECTED') AND sent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY quotation_id ORDER BY n) = 1),
waits AS (
  SELECT nursery_id, date_trunc('month', sent)::DATE AS month, (epoch_us(changed_at) - epoch_us(sent)) / 3.6e9 AS h
  FROM answered JOIN quotations USING (quotation_id)
  WHERE quotation_type = 'CUSTOMER' AND deleted_at IS NULL AND nursery_id IS NOT NULL)
SELECT nursery_id, month, count(*) AS answers, quantile_cont(h, 0.5) AS median_hours, quantile_cont(h, 0.9) AS p90_hours
FROM waits GROUP BY ALL
