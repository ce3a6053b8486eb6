-- What everyone who sees a quotation may do with it at 2025-09-01.
WITH staff AS (
    SELECT created_by_user_id AS user_id, quotation_id FROM quotations
    UNION SELECT assigned_manager_user_id, quotation_id FROM quotations
),
seen AS (
    SELECT q.*, p.user_id,
           EXISTS (SELECT 1 FROM nurseries n WHERE n.nursery_id = q.nursery_id AND n.owner_user_id = p.user_id) AS owner,
           p.user_id NOT IN (SELECT owner_user_id FROM nurseries WHERE owner_user_id IS NOT NULL)
               AND EXISTS (SELECT 1 FROM staff s WHERE s.user_id = p.user_id AND s.quotation_id = q.quotation_id) AS manager,
           p.user_id IS NOT DISTINCT FROM q.customer_user_id
               AND coalesce(q.status IN ('CUSTOMER_SENT', 'CUSTOMER_ACCEPTED', 'CUSTOMER_REJECTED', 'CONVERTED'), false) AS buyer,
           CASE WHEN q.status = 'CUSTOMER_SENT' AND q.valid_until < TIMESTAMP '2025-09-01 00:00:00' THEN 'EXPIRED'
                ELSE q.status END AS effective_status
    FROM quotations q JOIN (
        SELECT user_id, quotation_id FROM staff
        UNION SELECT customer_user_id, quotation_id FROM quotations
        UNION SELECT n.owner_user_id, o.quotation_id FROM quotations o JOIN nurseries n ON n.nursery_id = o.nursery_id
    ) p ON p.quotation_id = q.quotation_id AND p.user_id IS NOT NULL
    WHERE q.deleted_at IS NULL
)
SELECT user_id, quotation_id, effective_status,
       status IN ('INTERNAL_DRAFT', 'CUSTOMER_DRAFT') AND (owner OR manager)
           AND coalesce(assigned_manager_user_id = user_id, true) AS can_edit,
       owner AND status <> 'CONVERTED'
           AND effective_status IN ('INTERNAL_DRAFT', 'CUSTOMER_DRAFT', 'CUSTOMER_REJECTED', 'EXPIRED') AS can_delete,
       owner AND status <> 'CONVERTED' AS can_assign
FROM seen WHERE owner OR manager OR buyer
