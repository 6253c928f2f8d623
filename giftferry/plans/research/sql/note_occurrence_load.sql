WITH fields AS (
    SELECT *, unnest(['C', '1', '2', '3', '0']) AS mark,
           unnest(['Comment', 'Text 1', 'Text 2', 'Text 3', 'Details']) AS field,
           unnest([cprscomm, cprstext1, cprstext2, cprstext3, NULL]) AS note
    FROM profiled_research
    WHERE source_table = 'customprospect' AND source_label IS NOT NULL
)
SELECT 'NOTE_' || mark || '_' || rowkey AS external_id, account_id, profile_id,
       (SELECT target_id FROM record_type_ids WHERE object_type = 'Occurrence' AND record_name = 'Philanthropic Notes')
           AS record_type_id,
       'Custom Prospect ' || field AS other_source, note AS summary, source_label AS source_type,
       l1.label AS occurrence_type, l2.label AS lookup_2, l3.label AS lookup_3, (cprslook4 = '1') IS TRUE AS confirmed,
       cprsmoney1 AS amount_1, cprsmoney2 AS amount_2, cprsmoney3 AS amount_3,
       cprsdate1 AS date_1, cprsdate2 AS date_2, cprsdate3 AS date_3, crdate AS created_at, moddate AS modified_at
FROM fields
LEFT JOIN code_labels l1 ON l1.list = 'customprospect_lookup1' AND l1.code = cprslook1
LEFT JOIN code_labels l2 ON l2.list = 'customprospect_lookup2' AND l2.code = cprslook2
LEFT JOIN code_labels l3 ON l3.list = 'customprospect_lookup3' AND l3.code = cprslook3
WHERE note <> '' OR (mark = '0' AND concat(cprscomm, cprstext1, cprstext2, cprstext3) = '')
