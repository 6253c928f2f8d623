-- The legacy columns with their entry in the field dictionary, if any.
SELECT c.*, table_val AS column_alias, lookup_list
FROM all_columns c
LEFT JOIN trimmed_code_table ON list_name = 'fieldlst' AND table_code = table_name || '.' || column_name
WHERE is_legacy
