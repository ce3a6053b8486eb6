WITH baskets AS (SELECT DISTINCT order_id, plant_id FROM order_items WHERE plant_id IS NOT NULL),
holding AS (SELECT plant_id, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (
  SELECT a.plant_id AS plant_a, b.plant_id AS plant_b, count(*) AS orders_both
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.plant_id < b.plant_id GROUP BY ALL)
SELECT plant_a, plant_b, orders_both, orders_both / a.n AS confidence_ab, orders_both / b.n AS confidence_ba,
       orders_both * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN holding a ON a.plant_id = plant_a JOIN holding b ON b.plant_id = plant_b
