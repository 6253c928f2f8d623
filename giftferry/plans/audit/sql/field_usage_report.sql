SELECT table_name, source_table, column_name, data_type, count(*) AS row_count,
       count(value) FILTER (data_type <> 'boolean' OR value = 'true') AS used_count
FROM all_cells JOIN all_columns USING (table_name, column_name)
WHERE table_name IN ('research', 'target_extract')
GROUP BY ALL
