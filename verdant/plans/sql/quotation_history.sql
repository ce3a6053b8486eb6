WITH changes AS (
  SELECT quotation_id, log_id, changed_at, json_extract_string(new_data, '$.status') AS status
  FROM quotation_logs WHERE json_extract_string(new_data, '$.status') IS NOT NULL),
begins AS (
  SELECT * FROM changes
  QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY quotation_id ORDER BY changed_at, log_id))
SELECT quotation_id, (row_number() OVER w)::INT AS seq, status, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to
FROM begins WINDOW w AS (PARTITION BY quotation_id ORDER BY changed_at, log_id)
