WITH changes AS (
  SELECT quotation_id, changed_at, row_number() OVER (PARTITION BY quotation_id ORDER BY changed_at, log_id) AS n,
         upper(trim(json_extract_string(new_data, '$.status'))) AS status
  FROM quotation_logs),

accepted AS (
  SELECT quotation_id, arg_min(changed_at, n) AS accepted_at, min(n) AS n
  FROM changes WHERE status = 'CUSTOMER_ACCEPTED' GROUP BY ALL),
judged AS (
  SELECT quotation_id, accepted_at,
         coalesce(q.valid_until, (SELECT arg_max(c.changed_at, c.n) FROM changes c
                                  WHERE c.quotation_id = a.quotation_id AND c.status = 'CUSTOMER_SENT' AND c.n < a.n)
                                 + INTERVAL 15 DAY) AS deadline
  FROM accepted a JOIN quotations q USING (quotation_id))
SELECT * FROM judged WHERE deadline < accepted_at
