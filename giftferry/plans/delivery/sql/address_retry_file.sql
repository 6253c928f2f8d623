SELECT a.external_id, parent_id, state, country, coalesce(attempts, 0) AS attempts, error_text
FROM address_load a
LEFT JOIN stream_load_status s ON s.object_type = 'Address' AND s.external_id = a.external_id
WHERE target_id IS NULL
