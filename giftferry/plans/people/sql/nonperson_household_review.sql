SELECT h.target_id AS household_account_id, relkey, relisa AS spouse_role, h.record_name AS household_name,
       o.target_id AS head_account_id, o.external_id AS head_id, o.record_name AS head_name,
       t.record_name AS head_record_type
FROM target_records h
JOIN target_records o ON o.source_table = 'accounts' AND o.target_id = h.primary_member_id AND o.contact_id IS NULL
JOIN trimmed_relation ON relid = o.external_id AND relisa IN ('sp', 'lp', 'ssp', 'dsp')
LEFT JOIN target_records t ON t.source_table = 'record_types' AND t.target_id = o.record_type_id
WHERE h.source_table = 'accounts'
