SELECT if(table_code = '', 'default', table_code) AS external_id,
       if(table_code = '', 'Default', table_val[:80]) AS campaign_name, (table_actv = 'Y') IS TRUE AS is_active,
       if(table_actv = 'Y', 'In Progress', 'Completed') AS status, table_code IN ('AB', 'CR') AS annual_fund,
       (SELECT target_id FROM record_type_ids WHERE object_type = 'Campaign' AND record_name = 'Fundraising Campaign')
           AS record_type_id,
       table_date AS created_at
FROM trimmed_code_table
WHERE list_name = 'campaigns'
