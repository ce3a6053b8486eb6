-- Orders under the 100.00 minimum and the platform fee at 0 percent.
SELECT order_id,
       total_amount < 100.00 AS below_minimum,
       CAST(round(total_amount * 0 / 100, 2) AS DECIMAL(15,2)) AS fee
FROM nursery_orders
