SELECT 'con' || slot || '_' || schlkey AS external_id, schlkey::VARCHAR AS credential_id,
       if(slot % 2 = 1, 'Major', 'Minor') AS study_type, area_name, a.external_id AS area_id
FROM (SELECT schlkey, unnest([1, 2, 3, 4]) AS slot, unnest([schlcon1, schlcon2, schlcon3, schlcon4]) AS subject
      FROM degrees_of_persons WHERE institution = 'Quillmere College')
JOIN code_labels ON list = 'concentrations' AND code = subject AND code <> ''
JOIN area_of_study_load a ON area_name = label
