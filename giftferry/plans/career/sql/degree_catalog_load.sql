SELECT table_code AS external_id, table_val AS degree_name,
       CASE WHEN contains(table_val, 'Bachelor') OR table_type = 'u' THEN 'Bachelor''s Degree'
            WHEN contains(table_code, 'JD') THEN 'Doctoral Degree'
            WHEN contains(table_val, 'Master') THEN 'Master''s Degree'
            WHEN contains(table_val, 'Doctor') THEN 'Doctoral Degree'
            WHEN contains(table_val, 'Certif') THEN 'Certificate'
            WHEN contains(table_val, 'Associate') THEN 'Associate Degree' ELSE 'Other' END AS degree_type,
       nullif(table_comm, '') AS comments, table_date AS created_at
FROM trimmed_code_table
WHERE list_name = 'degrees' AND table_code <> ''
