SELECT table_code AS external_id, table_val AS appeal_name, coalesce(label, table_code) AS source_code,
       if(sol_camp IN (SELECT table_code FROM trimmed_code_table WHERE list_name = 'campaigns' AND table_code <> ''),
          sol_camp, 'default') AS campaign,
       if(table_actv = 'Y', 'Active', 'Inactive') AS status, table_type AS description, sol_campyr AS campaign_year,
       table_date AS created_at
FROM trimmed_code_table
LEFT JOIN code_labels ON list = 'appeal_fixes' AND code = table_val
WHERE list_name = 'solicitations' AND table_code <> ''
