-- Quotations as declared, every row converting.
SELECT *, true AS accepted, CAST(NULL AS VARCHAR) AS reason FROM quotations
