-- Per plan and month up to 2026-12-31: subscriptions started, cancelled, expired and active at month end.
WITH s AS (
    SELECT plan_id, start_date, subscription_status,
           CASE WHEN subscription_status = 'CANCELLED' THEN updated_at::DATE ELSE end_date END AS end_date,
           least(end_date, CASE WHEN subscription_status = 'CANCELLED' THEN updated_at::DATE - 1 END,
                 DATE '2026-12-31') AS stop
    FROM user_subscriptions WHERE start_date <= DATE '2026-12-31'
), events AS (
    SELECT plan_id, CAST(date_trunc('month', start_date) AS DATE) AS month, 'started' AS kind FROM s
    UNION ALL
    SELECT plan_id, CAST(date_trunc('month', end_date) AS DATE), lower(subscription_status) FROM s
    WHERE end_date IS NOT NULL AND end_date <= DATE '2026-12-31'
      AND subscription_status IN ('CANCELLED', 'EXPIRED')
    UNION ALL
    SELECT plan_id, month, 'active' FROM (
        SELECT plan_id, start_date, stop,
               CAST(unnest(generate_series(date_trunc('month', start_date), date_trunc('month', stop),
                                           INTERVAL 1 MONTH)) AS DATE) AS month
        FROM s WHERE stop >= start_date AND subscription_status IS DISTINCT FROM 'PAUSED') m
    WHERE last_day(month) >= start_date AND last_day(month) <= stop
)
SELECT plan_id, month,
       count(*) FILTER (WHERE kind = 'started') AS started,
       count(*) FILTER (WHERE kind = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE kind = 'expired') AS expired,
       count(*) FILTER (WHERE kind = 'active') AS active_at_month_end
FROM events GROUP BY plan_id, month
