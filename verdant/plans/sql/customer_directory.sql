-- One row per customer: records that share a user or a mobile, directly or through others, are one person's.
WITH RECURSIVE r AS (
    SELECT 'quotation' AS kind, customer_user_id AS user_id, recipient_mobile AS mobile, 0 AS spent FROM quotations
    UNION ALL
    SELECT 'order', buyer_user_id, customer_mobile,
           CASE WHEN order_status = 'COMPLETED' THEN coalesce(total_amount, 0) ELSE 0 END FROM nursery_orders
    UNION ALL
    SELECT 'account', user_id, mobile, 0 FROM users
), n AS (
    SELECT kind, user_id, spent, 'U' || user_id AS person,
           CASE WHEN length(regexp_replace(mobile, '[^0-9]', '', 'g')) >= 10
                THEN right(regexp_replace(mobile, '[^0-9]', '', 'g'), 10) END AS mobile
    FROM r
), links AS (
    SELECT DISTINCT person AS a, mobile AS b FROM n WHERE person IS NOT NULL AND mobile IS NOT NULL
), both_ways AS (
    SELECT a, b FROM links UNION ALL SELECT b, a FROM links
), reached AS (
    SELECT DISTINCT a AS name, a AS other FROM both_ways
    UNION
    SELECT reached.name, both_ways.b FROM reached JOIN both_ways ON both_ways.a = reached.other
), roots AS (
    SELECT name, min(other) AS root FROM reached GROUP BY name
)
SELECT coalesce(root, mobile, person) AS customer_key,
       coalesce(list(DISTINCT user_id ORDER BY user_id) FILTER (user_id IS NOT NULL), []) AS user_ids,
       coalesce(list(DISTINCT mobile ORDER BY mobile) FILTER (mobile IS NOT NULL), []) AS mobiles,
       count(*) FILTER (kind = 'quotation') AS quotations, count(*) FILTER (kind = 'order') AS orders,
       sum(spent)::DECIMAL(38, 2) AS spent
FROM n LEFT JOIN roots ON name = coalesce(mobile, person)
WHERE coalesce(mobile, person) IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (kind <> 'account') > 0
