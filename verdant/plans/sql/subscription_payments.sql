-- Payment rows for subscription charges, with default method and status.
SELECT payment_id, coalesce(payment_method, 'CARD') AS method,
       CASE WHEN provider IS NOT NULL OR coalesce(payment_method, 'CARD') = 'CARD' THEN 'PENDING' ELSE 'SUCCESS' END AS status,
       NOT (provider IS NOT NULL OR coalesce(payment_method, 'CARD') = 'CARD') AS paid
FROM payments
WHERE payment_for = 'SUBSCRIPTION' AND amount <> 0
