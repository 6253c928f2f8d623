-- The school rows of loaded persons, with their institution and dates worked out.
SELECT s.*, contact_id, i.label AS institution, n.label AS school_label,
       if(regexp_full_match(schldegyr, '[0-9]{4}'), nullif(try_cast(schldegyr AS INTEGER), 0), NULL) AS degree_year,
       if(regexp_full_match(schldegmn, '[0-9]{1,2}') AND regexp_full_match(coalesce(schldegdy, ''), '[0-9]{0,2}'),
          try(make_date(degree_year, schldegmn::INTEGER, coalesce(nullif(schldegdy, ''), '1')::INTEGER)), NULL)
           AS graduation_date,
       coalesce(nullif(schlprefyr, ''), nullif(schldegyr, '')) AS class_year
FROM trimmed_school s
JOIN account_crosswalk ON entity_id = schlid AND contact_id IS NOT NULL
LEFT JOIN code_labels i ON i.list = 'institutions' AND i.code = schlinstit
LEFT JOIN code_labels n ON n.list = 'school_names' AND n.code = schlschool
