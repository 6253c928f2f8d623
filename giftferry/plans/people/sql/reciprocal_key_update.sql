SELECT r.target_id AS relation_id, m.external_id AS mirror_external_id,
       regexp_replace(m.external_id, '(?s)^([^-]*)-(.*)$', '\2-\1') AS external_id
FROM target_records r
JOIN target_records m ON m.source_table = 'relations' AND m.target_id = r.inverse_id
WHERE r.source_table = 'relations' AND r.external_id IS NULL AND contains(m.external_id, '-')
