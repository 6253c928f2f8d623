-- The latest record type of each object and name.
SELECT object_type, record_name, target_id
FROM target_records
WHERE source_table = 'record_types'
QUALIFY row_number() OVER (PARTITION BY object_type, record_name ORDER BY rowno DESC) = 1
