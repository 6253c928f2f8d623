SELECT DISTINCT namekey::VARCHAR AS external_id, account_id, t.label AS name_type, s.label AS name_source,
       nametitle AS prefix, namefirst AS first_name, namemiddle AS middle_name, namelast AS last_name,
       namesuffix AS suffix, nameformn AS other_name, nameplural AS plural_name, namesalut AS salutation,
       namecsalut AS combined_salutation, namecomm AS comments, (namepubfl = 'Y') IS TRUE AS ok_to_publish,
       namecrdate::DATE AS start_date, if(namedflag = 'N', NULL, namedate::DATE) AS end_date,
       namecrdate AS created_at, namedate AS modified_at
FROM trimmed_entity_name
JOIN account_crosswalk ON entity_id = nameid
JOIN code_labels t ON t.list = 'name_types' AND t.code = nametype
LEFT JOIN code_labels s ON s.list = 'source_types' AND s.code = namesource
