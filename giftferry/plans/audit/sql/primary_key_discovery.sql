-- Tries every set of the columns without a null, each written as the bits of a number.
WITH examined AS MATERIALIZED (
    SELECT *, 'table' AS scope, '' AS part_name FROM all_rows
    UNION ALL SELECT *, 'part', cells[coalesce(list_position(names, 'source_table'), 1)] FROM all_rows
              WHERE table_name IN ('contact_point', 'research', 'target_extract', 'code_table')
), filled AS (
    SELECT table_name, scope, part_name, list(place) AS places
    FROM (SELECT table_name, scope, part_name, place
          FROM (SELECT * EXCLUDE (names, cells), unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
                FROM examined)
          GROUP BY ALL HAVING count(cell) = count(*))
    GROUP BY ALL
), sets AS (
    SELECT table_name, scope, part_name, bits, [p FOR p, i IN places IF (bits >> (i - 1)) & 1 = 1] AS chosen
    FROM (SELECT *, unnest(range(1, 1::BIGINT << len(places))) AS bits FROM filled)
), keys AS MATERIALIZED (
    SELECT table_name, scope, part_name, bits, any_value(list_sort(list_select(names, chosen))) AS named,
           count(*) AS row_count
    FROM sets JOIN examined USING (table_name, scope, part_name)
    GROUP BY ALL HAVING count(DISTINCT list_select(cells, chosen)) = count(*)
)
SELECT table_name, scope, part_name, array_to_string(named, ',') AS key_columns, len(named)::INT AS column_count,
       row_count
FROM keys
ANTI JOIN (SELECT table_name, scope, part_name,
                  unnest([bits + (1::BIGINT << i) FOR i IN range(62) IF (bits >> i) & 1 = 0]) AS bits FROM keys)
    USING (table_name, scope, part_name, bits)
