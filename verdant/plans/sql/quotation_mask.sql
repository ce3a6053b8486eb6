-- Recipient contact and rejection reason hidden from manager-only viewers.
SELECT q.quotation_id,
       coalesce(q.assigned_manager_user_id, q.created_by_user_id) AS viewer_user_id,
       CASE WHEN o.user_id IS NULL THEN NULL ELSE q.recipient_name END AS recipient_name,
       CASE WHEN o.user_id IS NULL THEN NULL ELSE q.recipient_mobile END AS recipient_mobile,
       CASE WHEN o.user_id IS NULL THEN NULL ELSE q.rejection_reason END AS rejection_reason
FROM quotations q
LEFT JOIN (SELECT DISTINCT owner_user_id AS user_id FROM nurseries WHERE owner_user_id IS NOT NULL) o
       ON o.user_id = coalesce(q.assigned_manager_user_id, q.created_by_user_id)
