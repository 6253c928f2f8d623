WITH typed AS MATERIALIZED (
    SELECT *, column_name IN ('coreid', 'namekey', 'relkey', 'addrkey', 'rowkey', 'schlkey', 'jobskey', 'giftkey',
                              'paykey') AS is_first
    FROM described_columns WHERE data_type IN ('string', 'bigint')
), counted AS MATERIALIZED (
    SELECT table_name, column_name, data_type, is_first, value, count(*) AS n
    FROM (SELECT table_name, unnest(names) AS column_name, unnest(cells) AS value FROM all_rows)
    JOIN typed USING (table_name, column_name)
    WHERE value <> '' GROUP BY ALL
), parents AS MATERIALIZED (
    SELECT table_name AS parent_table, '' AS parent_list, table_name AS known_as, typed.data_type, value
    FROM typed LEFT JOIN counted USING (table_name, column_name) WHERE typed.is_first
    UNION SELECT 'code_table', list_name, list_name, 'string', table_code
          FROM trimmed_code_table WHERE list_name <> 'fieldlst'
), pairs AS (
    SELECT table_name, column_name, parent_table, parent_list, (lookup_list = known_as) IS TRUE AS is_declared
    FROM typed JOIN (SELECT DISTINCT * EXCLUDE (value) FROM parents) USING (data_type) WHERE NOT is_first
), measured AS (
    SELECT pairs.* EXCLUDE (is_declared), coalesce(own.n, 0)::BIGINT AS row_count, coalesce(own.k, 0) AS value_count,
           coalesce(hit.n, 0)::BIGINT AS matched_rows, coalesce(hit.k, 0) AS matched_values,
           (10 * hit.n >= 9 * own.n OR 10 * hit.k >= 9 * own.k) IS TRUE AS is_candidate, is_declared
    FROM pairs
    LEFT JOIN (SELECT table_name, column_name, sum(n) AS n, count(*) AS k FROM counted GROUP BY ALL) own
        USING (table_name, column_name)
    LEFT JOIN (SELECT table_name, column_name, parent_table, parent_list, sum(n) AS n, count(*) AS k
               FROM counted JOIN parents USING (data_type, value) GROUP BY ALL) hit
        USING (table_name, column_name, parent_table, parent_list)
)
SELECT * EXCLUDE (is_declared),
       is_candidate AND matched_rows = max(matched_rows) FILTER (is_candidate)
                                           OVER (PARTITION BY table_name, column_name) AS is_best, is_declared
FROM measured WHERE matched_rows > 0 OR is_declared
