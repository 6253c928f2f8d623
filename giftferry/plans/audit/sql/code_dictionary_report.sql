SELECT list_name, table_code AS code, table_val AS label, table_type AS group_code, g.label AS group_label, lookup_list
FROM trimmed_code_table LEFT JOIN code_labels g ON g.list = 'table_groups' AND g.code = table_type
WHERE list_name IN ('attribute_type', 'comment_type')
UNION ALL
SELECT list_name, table_code, table_val, split_part(table_code, '.', 1), NULL, lookup_list
FROM trimmed_code_table
WHERE list_name = 'fieldlst' AND (starts_with(table_code, 'corebio.') OR starts_with(table_code, 'school.'))
