SELECT person_id || 'S' AS external_id, relfirst AS first_name, relmiddle AS middle_name,
       if(rellast = '', namelast, rellast) AS last_name, reltitle AS salutation, relsuffix AS suffix,
       relcomm AS description, relbirthdt::DATE AS birth_date, (relwhose = 'dsp') IS TRUE AS deceased,
       CASE relsex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS gender,
       if(constituency = 'Alumni', 'Friend', constituency) AS constituent_role,
       'B. Nonalumni Individuals' AS donor_category,
       (SELECT target_id FROM record_type_ids WHERE object_type = 'Account' AND record_name = 'Person Account')
           AS record_type_id,
       account_id, relcrdate AS created_at, reldate AS modified_at
FROM current_spouses
JOIN trimmed_relation USING (relkey)
JOIN householders ON coreid = person_id
LEFT JOIN account_crosswalk ON entity_id = person_id || 'S'
WHERE partner_id IS NULL
