-- For files that declare no widths and let every column be null, which is all that a view of them can show.
WITH parents AS (
    SELECT table_name AS lookup_list, table_name AS parent FROM all_columns WHERE is_legacy
    UNION SELECT list_name, concat_ws('.', 'code_table', nullif(list_name, '')) FROM trimmed_code_table
)
SELECT table_name, column_name, data_type, if(data_type ^@ 'decimal', '19,4', NULL) AS declared_size,
       NULL::VARCHAR AS nullability, column_alias, points_at, coalesce(used, 0) AS usage_count
FROM described_columns
LEFT JOIN (SELECT lookup_list, string_agg(parent, ',' ORDER BY parent) AS points_at FROM parents GROUP BY ALL)
    USING (lookup_list)
LEFT JOIN (SELECT table_name, column_name, count(value) AS used FROM all_cells GROUP BY ALL)
    USING (table_name, column_name)
