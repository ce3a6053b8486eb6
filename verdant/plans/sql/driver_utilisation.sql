WITH trips AS (
  SELECT driver_id, dispatch_id, min(recorded_at) AS s, max(recorded_at) AS e
  FROM driver_pings WHERE dispatch_id IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, s > max(e) OVER (PARTITION BY driver_id ORDER BY s, e, dispatch_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap FROM trips),
grouped AS (
  SELECT *, count(*) FILTER (gap) OVER (PARTITION BY driver_id ORDER BY s, e, dispatch_id) AS island FROM marked),
islands AS (SELECT driver_id, island, min(s) AS s, max(e) AS e FROM grouped GROUP BY ALL),
days AS (
  SELECT driver_id, a, b, unnest(generate_series(date_trunc('day', a)::TIMESTAMP, b, INTERVAL 1 DAY)) AS d
  FROM (SELECT driver_id, min(s) AS a, max(e) AS b FROM trips GROUP BY ALL)),
busy AS (
  SELECT d.driver_id, d.d, sum(epoch_us(least(i.e, d.d + INTERVAL 1 DAY)) - epoch_us(greatest(i.s, d.d))) AS us
  FROM days d JOIN islands i ON i.driver_id = d.driver_id AND i.s < d.d + INTERVAL 1 DAY AND i.e >= d.d GROUP BY ALL),
counted AS (
  SELECT d.driver_id, d.d, count(*) AS n
  FROM days d JOIN trips t ON t.driver_id = d.driver_id AND t.s::DATE <= d.d::DATE AND t.e::DATE >= d.d::DATE
  GROUP BY ALL),
hours AS (
  SELECT d.driver_id, d.d::DATE AS day, coalesce(n, 0) AS trips, coalesce(us, 0) AS busy,
         epoch_us(least(b, d.d + INTERVAL 1 DAY)) - epoch_us(greatest(a, d.d)) AS total
  FROM days d LEFT JOIN busy USING (driver_id, d) LEFT JOIN counted USING (driver_id, d))
SELECT driver_id, day, trips, busy / 3.6e9 AS trip_hours, (total - busy) / 3.6e9 AS between_hours,
       CASE WHEN total > 0 THEN busy / total END AS utilisation
FROM hours
