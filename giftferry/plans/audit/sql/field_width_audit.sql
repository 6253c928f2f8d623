SELECT table_name, column_name, max(length(value))::INTEGER AS max_length,
       count(*) FILTER (length(value) > 255) AS over_255
FROM all_columns LEFT JOIN all_cells USING (table_name, column_name)
WHERE is_legacy AND data_type = 'string'
GROUP BY ALL
