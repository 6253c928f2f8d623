SELECT p.* EXCLUDE (route, pledge_xid, payment_xid) REPLACE (s.start_date AS due_date), s.external_id AS schedule_id
FROM migrated_payments p
LEFT JOIN commitment_schedule_load s ON s.external_id = payment_xid || 'p-' || pledge_xid
WHERE route = 'scheduled_payment'
