SELECT *
FROM (
    SELECT source_table, rowkey, ownerid AS owner_id,
           CASE WHEN account_id IS NULL THEN 'no_account' WHEN nameid IS NULL THEN 'no_preferred_name'
                WHEN source_table = 'finance' AND t.code IS NULL THEN 'unknown_type'
                WHEN source_table IN ('finance', 'customprospect')
                    AND s.code IS NULL THEN 'unknown_source' END AS reason
    FROM trimmed_research
    LEFT JOIN account_crosswalk ON entity_id = ownerid
    LEFT JOIN preferred_names ON nameid = ownerid
    LEFT JOIN code_labels t ON t.list = 'financial_types' AND t.code = fintype
    LEFT JOIN code_labels s ON s.list = 'source_types' AND s.code = srccode
    WHERE source_table IN ('finance', 'customprospect', 'demogrph', 'rating')
)
WHERE reason IS NOT NULL
