WITH counted AS MATERIALIZED (
    SELECT table_name, column_name, row_kind, data_type, value, count(*) AS n,
           column_name IN ('coreid', 'namekey', 'relkey', 'addrkey', 'rowkey', 'schlkey', 'jobskey', 'giftkey',
                           'paykey') AS is_first
    FROM (SELECT table_name, unnest(names) AS column_name, unnest(cells) AS value,
                 cells[list_position(names, CASE table_name WHEN 'entity_name' THEN 'nametype'
                                                            WHEN 'relation' THEN 'relisa'
                                                            WHEN 'gifts' THEN 'gifttype'
                                                            ELSE 'source_table' END)] AS row_kind
          FROM all_rows)
    JOIN described_columns USING (table_name, column_name)
    WHERE data_type IN ('string', 'bigint') AND value <> '' GROUP BY ALL
), parents AS (
    SELECT table_name AS parent_table, '' AS parent_list, data_type, value FROM counted WHERE is_first
    UNION SELECT 'code_table', list_name, 'string', table_code FROM trimmed_code_table WHERE list_name <> 'fieldlst'
), kinds AS MATERIALIZED (
    SELECT table_name, column_name, row_kind, sum(n)::BIGINT AS row_count, count(*) AS value_count
    FROM counted WHERE NOT is_first AND row_kind IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT table_name, column_name, row_kind, parent_table, parent_list, true AS is_general
    FROM kinds JOIN foreign_key_discovery USING (table_name, column_name) WHERE is_best
), hits AS (
    SELECT table_name, column_name, row_kind, parent_table, parent_list, sum(n) AS n, count(*) AS k
    FROM counted JOIN parents USING (data_type, value) GROUP BY ALL
), measured AS (
    SELECT table_name, column_name, row_kind, parent_table, parent_list, row_count, value_count,
           coalesce(n, 0)::BIGINT AS matched_rows, coalesce(k, 0) AS matched_values, is_general IS TRUE AS is_general,
           (10 * n >= 9 * row_count OR 10 * k >= 9 * value_count) IS TRUE AS fits
    FROM expected FULL JOIN hits USING (table_name, column_name, row_kind, parent_table, parent_list)
    JOIN kinds USING (table_name, column_name, row_kind)
)
SELECT * EXCLUDE (is_general, fits),
       CASE WHEN NOT is_general THEN 'conditional' WHEN fits THEN 'holds' ELSE 'fails' END AS verdict
FROM measured
WINDOW kind AS (PARTITION BY table_name, column_name, row_kind)
QUALIFY is_general
     OR fits AND matched_rows = max(matched_rows) FILTER (fits) OVER kind AND NOT bool_or(is_general AND fits) OVER kind
