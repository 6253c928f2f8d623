-- The latest account of each external id.
SELECT external_id AS entity_id, target_id AS account_id, contact_id, record_name AS account_name
FROM target_records
WHERE source_table = 'accounts' AND external_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY rowno DESC) = 1
