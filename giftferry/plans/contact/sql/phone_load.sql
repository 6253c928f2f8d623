SELECT external_id, account_id AS parent_id, usage_type, phone_number[:40] AS telephone_number,
       if(length(regexp_replace(phone_number, '[() .-]', '', 'g')) > 10, phone_number, NULL) AS international_number,
       CASE WHEN usage_type IN ('Home', 'Former Home') THEN 'Home' WHEN usage_type = 'Cell Phone' THEN 'Mobile' END
           AS phone_type,
       usage_type IN ('Direct Fax', 'Former Fax') AS is_fax, contains(usage_type, 'Business') AS is_business,
       NOT contains(usage_type, 'Business') AS is_personal, false AS is_primary, (phnchk1 = 'Y') IS TRUE AS is_sms,
       (p.restriction = 'Do Not Text') IS TRUE AS do_not_text,
       if(p.restriction IN ('Do Not Text', ''), NULL, p.restriction) AS restriction,
       nullif(label, '') AS data_source, nullif(phntxt4, '') AS comments, phndate1 AS verified_at,
       if(starts_with(usage_type, 'Former'), TIMESTAMP '2026-07-14', NULL) AS active_to,
       if(p.modified_at < p.created_at, p.modified_at, p.created_at) AS created_at,
       if(p.modified_at < p.created_at, p.created_at, p.modified_at) AS modified_at
FROM phone_consolidation p
JOIN account_crosswalk ON entity_id = owner_id
LEFT JOIN trimmed_contact_point ON source_table = 'phone' AND rowkey::VARCHAR = external_id
LEFT JOIN code_labels ON list = 'source_types' AND code = srccode
