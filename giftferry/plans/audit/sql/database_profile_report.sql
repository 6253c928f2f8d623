WITH counts AS (
    SELECT table_name, column_name, value, count(*) AS n FROM all_cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, 0 AS ordinal, data_type, column_alias, lookup_list,
       if(lookup_list = 'corebio', '(link by coreid)', NULL) AS code, code AS label,
       (SELECT coalesce(sum(n), 0) FROM counts u WHERE u.table_name = d.table_name AND u.column_name = d.column_name)
           ::BIGINT AS usage_count
FROM described_columns d
UNION ALL
SELECT d.table_name, d.column_name,
       row_number() OVER (PARTITION BY d.table_name, d.column_name ORDER BY table_code)::INTEGER,
       NULL, NULL, d.lookup_list, table_code, table_val, coalesce(n, 0)
FROM described_columns d
JOIN trimmed_code_table c ON list_name = d.lookup_list
LEFT JOIN counts u ON u.table_name = d.table_name AND u.column_name = d.column_name AND value = table_code
