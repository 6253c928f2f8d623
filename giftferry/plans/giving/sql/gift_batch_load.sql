SELECT min(table_code) AS first_code, external_id, description, owner_id, sum(table_amt2)::DECIMAL(19, 4) AS amount,
       max(table_date) AS last_processed_at
FROM (
    SELECT *, table_user || '-' || table_val AS external_id, table_comm AS description,
           (SELECT min(target_id) FROM target_records WHERE source_table = 'users' AND external_username = table_user)
               AS owner_id
    FROM trimmed_code_table
    WHERE list_name = 'gift_batch_number'
)
WHERE external_id IS NOT NULL
GROUP BY external_id, description, owner_id
