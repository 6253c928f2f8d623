-- The numbers that approx_column_cardinality estimates.
SELECT table_name, column_name, count(nullif(value, '')) AS filled_count,
       count(DISTINCT nullif(value, '')) AS distinct_count
FROM all_columns LEFT JOIN all_cells USING (table_name, column_name)
WHERE is_legacy AND data_type = 'string'
GROUP BY ALL
