SELECT min(table_code) AS external_id, table_val AS area_name, count(*) AS code_count
FROM trimmed_code_table
WHERE list_name = 'concentrations' AND table_code <> '' AND table_val IS NOT NULL
  AND (table_actv = 'Y' OR table_code IN (SELECT unnest([schlcon1, schlcon2, schlcon3, schlcon4]) FROM trimmed_school))
GROUP BY table_val
