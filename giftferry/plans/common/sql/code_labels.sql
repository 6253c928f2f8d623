-- The known codes of every list.
SELECT list_name AS list, table_code AS code, table_val AS label
FROM trimmed_code_table
WHERE table_val IS NOT NULL
