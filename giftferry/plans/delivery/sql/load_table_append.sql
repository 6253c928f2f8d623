SELECT external_id, 'FINC' AS source_name, target_id, error_text, account_id, profile_id, record_type_id,
       occurrence_type, summary, amount, NULL::DECIMAL(19, 4) AS amount_1, created_at
FROM wealth_occurrence_load JOIN load_result_writeback USING (external_id)
WHERE object_type = 'Occurrence'
UNION ALL
SELECT external_id, left(external_id, 6), NULL, NULL, account_id, profile_id, record_type_id,
       occurrence_type, summary, NULL, amount_1, created_at
FROM note_occurrence_load
