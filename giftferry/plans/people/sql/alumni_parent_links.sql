SELECT target_id AS account_id,
       (SELECT min(target_id) FROM target_records WHERE source_table = 'accounts' AND record_name = 'Quillmere College')
           AS parent_id
FROM target_records
WHERE source_table = 'accounts' AND account_type = 'Alumni Organization'
