-- The research rows whose owner has an account and a preferred name.
SELECT r.*, account_id, 'rp_' || ownerid AS profile_id, label AS source_label
FROM trimmed_research r
JOIN account_crosswalk ON entity_id = ownerid
JOIN preferred_names ON nameid = ownerid
LEFT JOIN code_labels ON list = 'source_types' AND code = srccode
