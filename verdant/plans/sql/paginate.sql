-- Page 3 (50 per page) of live quotations by total descending, ties by id.
SELECT CAST(position AS INTEGER) AS position, quotation_id, total_amount FROM (
    SELECT row_number() OVER (ORDER BY total_amount DESC NULLS LAST, quotation_id) AS position,
           quotation_id, total_amount
    FROM quotations WHERE deleted_at IS NULL
) r WHERE position BETWEEN 101 AND 150
