SELECT table_name, column_name, value AS bad_value, d.lookup_list, count(*) AS row_count
FROM described_columns d JOIN all_cells USING (table_name, column_name)
WHERE value IS NOT NULL AND d.lookup_list IS NOT NULL
  AND if(d.lookup_list = 'corebio',
         value <> '' AND value NOT IN (SELECT coreid FROM trimmed_corebio),
         NOT EXISTS (SELECT 1 FROM trimmed_code_table WHERE list_name = d.lookup_list AND table_code = value))
GROUP BY ALL
