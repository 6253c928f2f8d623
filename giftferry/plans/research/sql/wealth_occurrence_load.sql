SELECT 'FINC_' || rowkey AS external_id, account_id, profile_id,
       (SELECT target_id FROM record_type_ids WHERE object_type = 'Occurrence' AND record_name = 'Wealth')
           AS record_type_id,
       t.label AS occurrence_type, source_label AS source_type, c.label AS other_source, finamount AS amount,
       finevaldt AS collected_at, finacqdt AS acquired_at, fincomm AS summary, findescr AS description,
       (finactive = 'Y') IS TRUE AS is_active, (finlook1 = '1') IS TRUE AS confirmed,
       crdate AS created_at, moddate AS modified_at
FROM profiled_research
JOIN code_labels t ON t.list = 'financial_types' AND t.code = fintype
LEFT JOIN code_labels c ON c.list = 'rating_companies' AND c.code = finratcomp AND c.code = 'we'
WHERE source_table = 'finance' AND source_label IS NOT NULL
