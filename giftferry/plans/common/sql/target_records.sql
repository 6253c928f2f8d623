-- The last imported row of each record in each extract.
SELECT *
FROM trimmed_target_extract
WHERE target_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, target_id ORDER BY rowno DESC) = 1
