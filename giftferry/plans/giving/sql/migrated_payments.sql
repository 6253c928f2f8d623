-- The payment groups that any of the three payment loads takes, with the name of that load.
SELECT first_giftkey, payment_xid || '-' || pledge_xid AS external_id, c.external_id AS commitment_id,
       account_id AS donor_account_id,
       commitment_name || if(c.balance > 0 AND gifttype = 'w', ' Write Off', ' Payment') AS payment_name,
       if(contact_id IS NULL, 'Organizational', 'Individual') AS gift_type, r.amount,
       if(gifttype = 'w', 'Written-Off', 'Unpaid') AS status, effective_at AS transaction_at,
       effective_at::DATE AS due_date, if(tender = '', 'Check', tender) AS payment_method, anonymous,
       a.external_id AS appeal,
       CASE WHEN a.external_id IS NOT NULL THEN NULL
            WHEN campaign_code IN (SELECT external_id FROM campaign_load) THEN campaign_code
            ELSE 'default' END AS campaign,
       batch, check_number, r.comments,
       if(r.modified_at < r.created_at, r.modified_at, r.created_at) AS created_at,
       if(r.modified_at < r.created_at, r.created_at, r.modified_at) AS modified_at,
       CASE WHEN c.balance = 0 THEN 'closed_payment' WHEN gifttype = 'w' THEN 'open_writeoff'
            ELSE 'scheduled_payment' END AS route,
       pledge_xid, payment_xid
FROM payment_rollup r
JOIN commitment_load c ON c.external_id = pledge_xid::VARCHAR AND c.balance >= 0
JOIN account_crosswalk ON entity_id = donor_id
LEFT JOIN source_code_load a ON a.external_id = appeal_code
