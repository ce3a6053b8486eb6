-- Owner, manager and buyer routes over live quotations.
WITH live AS (SELECT * FROM quotations WHERE deleted_at IS NULL),
owner_ids AS (SELECT DISTINCT owner_user_id AS user_id FROM nurseries WHERE owner_user_id IS NOT NULL),
managers AS (
    SELECT user_id FROM (
        SELECT created_by_user_id AS user_id FROM quotations
        UNION SELECT assigned_manager_user_id FROM quotations) s
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM owner_ids)
)
SELECT DISTINCT user_id, quotation_id FROM (
    SELECT n.owner_user_id AS user_id, q.quotation_id
    FROM nurseries n JOIN live q ON q.nursery_id = n.nursery_id WHERE n.owner_user_id IS NOT NULL
    UNION ALL
    SELECT q.created_by_user_id, q.quotation_id FROM live q WHERE q.created_by_user_id IN (SELECT user_id FROM managers)
    UNION ALL
    SELECT q.assigned_manager_user_id, q.quotation_id FROM live q WHERE q.assigned_manager_user_id IN (SELECT user_id FROM managers)
    UNION ALL
    SELECT q.customer_user_id, q.quotation_id FROM live q
    WHERE q.customer_user_id IS NOT NULL
      AND q.status IN ('CUSTOMER_SENT', 'CUSTOMER_ACCEPTED', 'CUSTOMER_REJECTED', 'CONVERTED')
) r
