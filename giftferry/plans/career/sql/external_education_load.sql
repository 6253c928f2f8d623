SELECT schlkey::VARCHAR AS external_id, contact_id, m.account_id AS institution_account_id,
       m.new_external_id AS institution_external_id, coalesce(nullif(label, ''), 'Unknown Degree') AS degree_name,
       graduation_date, class_year, schlcomm AS notes, nullif(school_label, '') AS school_name,
       schlcrdate AS created_at, schldate AS modified_at
FROM degrees_of_persons
JOIN institution_account_match m ON institution_code = schlinstit AND institution_name <> 'Quillmere College'
LEFT JOIN code_labels ON list = 'degrees' AND code = schldegree
