-- Each quotation's total recomputed from its lines; unpriced lines add 0.
WITH lines AS (
    SELECT quotation_id,
           sum(coalesce(round(CAST(quantity AS DECIMAL(38,2)) * CAST(unit_price AS DECIMAL(38,2)), 2), 0)) AS line_total
    FROM quotation_items GROUP BY quotation_id
)
SELECT q.quotation_id,
       CAST(coalesce(l.line_total, 0) AS DECIMAL(38,2)) AS computed_total,
       q.total_amount AS stored_total,
       CAST(coalesce(l.line_total, 0) - q.total_amount AS DECIMAL(38,2)) AS drift
FROM quotations q LEFT JOIN lines l ON l.quotation_id = q.quotation_id
