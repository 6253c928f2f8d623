SELECT 'dp_' || rowkey AS external_id, account_id, profile_id, 'Demographic Profile' AS assessment_type,
       t.label AS subtype, c.label AS rating_company, source_label AS data_source, demovalue AS short_summary,
       democomm AS extended_summary, demordate AS assessed_at, (demoactive = 'Y') IS TRUE AS is_active,
       crdate AS created_at, moddate AS modified_at
FROM profiled_research
LEFT JOIN code_labels t ON t.list = 'demographic_type' AND t.code = demotype
LEFT JOIN code_labels c ON c.list = 'rating_companies' AND c.code = demortngco
WHERE source_table = 'demogrph'
