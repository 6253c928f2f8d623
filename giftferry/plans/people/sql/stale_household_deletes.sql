SELECT target_id AS account_id, external_id
FROM target_records
WHERE source_table = 'accounts' AND record_type_id IN (
    SELECT target_id FROM target_records WHERE source_table = 'record_types' AND record_name = 'Household')
