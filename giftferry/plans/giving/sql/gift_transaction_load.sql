SELECT xid::VARCHAR AS external_id, account_id AS donor_account_id,
       account_name || ' ' || strftime(gifteffdat, '%m/%d/%y') || ' Outright Gift' AS gift_name,
       if(contact_id IS NULL, 'Organizational', 'Individual') AS gift_type, total::DECIMAL(19, 4) AS amount,
       'Unpaid' AS status, gifteffdat AS transaction_at, giftprocdt AS processed_at,
       coalesce(nullif(t.label, ''), 'Check') AS payment_method, giftanon IS DISTINCT FROM 'N' AS anonymous,
       a.external_id AS appeal,
       coalesce(a.campaign, if(giftcamp IN (SELECT external_id FROM campaign_load), giftcamp, NULL)) AS campaign,
       giftbatch AS batch, giftchckno AS check_number, giftcomm AS comments, c1.label AS class_1, c2.label AS class_2,
       s.label AS data_source, giftcrdate AS created_at, giftdate AS modified_at
FROM (SELECT xid, sum(amount) AS total FROM outright_gift_lines GROUP BY xid HAVING bool_or(is_primary))
JOIN trimmed_gifts ON giftkey = xid AND giftallkey = xid
JOIN account_crosswalk ON entity_id = giftid
LEFT JOIN source_code_load a ON a.external_id = giftsolic
LEFT JOIN code_labels t ON t.list = 'tender' AND t.code = gifttender
LEFT JOIN code_labels c1 ON c1.list = 'transaction_class' AND c1.code = giftclass1
LEFT JOIN code_labels c2 ON c2.list = 'transaction_class2' AND c2.code = giftclass2
LEFT JOIN code_labels s ON s.list = 'source_types' AND s.code = giftsource
