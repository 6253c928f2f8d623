SELECT coreid || 'ct' AS external_id, account_id,
       CASE WHEN label = '' THEN 'Friend' WHEN starts_with(label, 'Former') THEN 'Parent' ELSE label END AS role_type,
       if(starts_with(label, 'Former'), 'Former', 'Active') AS status, true AS is_primary,
       corecrdate AS created_at, coredate AS modified_at
FROM trimmed_corebio
JOIN account_crosswalk ON entity_id = coreid AND contact_id IS NOT NULL
JOIN code_labels ON list = 'constituent_types' AND code = coreconst
