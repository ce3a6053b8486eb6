-- Everyone named in the tables, by what they own, handle and buy.
WITH handled AS (
    SELECT created_by_user_id AS user_id, nursery_id FROM quotations
    UNION SELECT assigned_manager_user_id, nursery_id FROM quotations
    UNION SELECT assigned_manager_user_id, coalesce(nursery_id, seller_nursery_id) FROM nursery_orders
),
buyers AS (SELECT customer_user_id AS user_id FROM quotations UNION SELECT buyer_user_id FROM nursery_orders),
people AS (
    SELECT user_id FROM handled UNION SELECT user_id FROM buyers UNION SELECT owner_user_id FROM nurseries
),
told AS (
    SELECT user_id,
           user_id IN (SELECT user_id FROM buyers WHERE user_id IS NOT NULL) AS buys,
           user_id IN (SELECT user_id FROM handled WHERE user_id IS NOT NULL) AS handles,
           user_id IN (SELECT owner_user_id FROM nurseries WHERE owner_user_id IS NOT NULL) AS owns
    FROM people WHERE user_id IS NOT NULL
)
SELECT user_id,
       list_filter([CASE WHEN buys THEN 'BUYER' END, CASE WHEN handles THEN 'MANAGER' END,
                    CASE WHEN owns THEN 'OWNER' END], lambda x: x IS NOT NULL) AS roles,
       (SELECT min(n.nursery_id) FROM nurseries n WHERE n.owner_user_id = told.user_id) AS owned_nursery_id,
       (SELECT min(h.nursery_id) FROM handled h WHERE h.user_id = told.user_id) AS managed_nursery_id,
       handles AND NOT owns AS manager_only
FROM told
