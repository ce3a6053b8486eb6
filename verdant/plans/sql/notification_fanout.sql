-- Manager on assignment, buyer on send, owner on answer.
SELECT DISTINCT quotation_id, event, recipient_user_id FROM (
    SELECT quotation_id, 'assigned' AS event, assigned_manager_user_id AS recipient_user_id
    FROM quotations WHERE assigned_manager_user_id IS NOT NULL
    UNION ALL
    SELECT quotation_id, 'sent', customer_user_id FROM quotations WHERE status = 'CUSTOMER_SENT'
    UNION ALL
    SELECT q.quotation_id, 'answered', n.owner_user_id
    FROM quotations q LEFT JOIN nurseries n ON n.nursery_id = q.nursery_id
    WHERE q.status IN ('CUSTOMER_ACCEPTED', 'CUSTOMER_REJECTED')
) e WHERE recipient_user_id IS NOT NULL
