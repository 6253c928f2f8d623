SELECT coreid AS external_id, p.namelast AS last_name, p.namefirst AS first_name, p.namemiddle AS middle_name,
       p.namesuffix AS suffix, p.nametitle AS salutation, p.nameformn AS formal_name, p.namesalut AS formal_salutation,
       n.namefirst AS nickname, ps.nameformn AS president_salutation,
       (n.namefirst <> '') IS TRUE AS nickname_override,
       (p.nameformn <> '') IS TRUE AS formal_name_override,
       (p.namesalut <> '') IS TRUE AS formal_salutation_override,
       (ps.nameformn <> '') IS TRUE AS president_salutation_override,
       corebirthd::DATE AS birth_date, deathdecdt::DATE AS death_date, deathid IS NOT NULL AS deceased,
       CASE coresex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'C' THEN 'Combined' END AS gender,
       nullif(m.label, '') AS marital_status, nullif(c.label, '') AS constituent_role,
       nullif(s.label, '') AS account_source, nullif(corecomm, '') AS description, i.label AS industry,
       if(c.label = 'Alumni', 'A. Alumni', 'B. Nonalumni Individuals') AS donor_category,
       (SELECT target_id FROM record_type_ids WHERE object_type = 'Account' AND record_name = 'Person Account')
           AS record_type_id,
       corecrdate AS created_at, coredate AS modified_at
FROM person_entities
LEFT JOIN preferred_names p ON p.nameid = coreid
LEFT JOIN latest_names n ON n.nameid = coreid AND n.nametype = 'n'
LEFT JOIN latest_names ps ON ps.nameid = coreid AND ps.nametype = 'ps'
LEFT JOIN code_labels m ON m.list = 'marital_status' AND m.code = coremaritl
LEFT JOIN code_labels c ON c.list = 'constituent_types' AND c.code = coreconst
LEFT JOIN code_labels s ON s.list = 'source_types' AND s.code = coresource
LEFT JOIN code_labels i ON i.list = 'industries' AND i.code = coreindust
