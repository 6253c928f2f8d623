SELECT coreid AS external_id,
       CASE WHEN regexp_matches(e.label, '(?s)Non.*Hispanic') THEN 'Not Hispanic/Latino'
            WHEN e.label = 'Hispanic' THEN 'Hispanic/Latino'
            WHEN e.label IN ('N/A', 'Unknown') THEN 'Unknown' END AS ethnicity,
       CASE WHEN e.label IN ('N/A', 'Unknown') THEN 'Unknown'
            WHEN e.label = 'Native American or Alaskan' THEN 'Native American/Alaska Native'
            WHEN e.label IN ('Asian', 'Native Hawaiian Pacific') THEN 'Asian/Pacific Islander'
            WHEN starts_with(e.label, 'White') THEN 'Caucasian/White'
            WHEN starts_with(e.label, 'Black') THEN 'African American/Black' END AS race,
       if(e.label = 'International Student (Non-Resident Alien)', e.label, NULL) AS citizenship,
       nullif(concat_ws(' ', nullif(concat_ws(', ', nullif(deathcity, ''), nullif(deathplace, '')), ''),
                        nullif(c.label, '')), '') AS death_location,
       nullif(concat_ws('; ', nullif(deathnotif, ''), nullif(deathcorr, '')), '') AS death_corroboration,
       nullif(deathcause, '') AS death_cause, nullif(coreprefyr, '') AS class_year,
       nullif(corealtid, '') AS alternate_id
FROM person_entities
LEFT JOIN code_labels e ON e.list = 'ethnic_groups' AND e.code = coreethnic
LEFT JOIN code_labels c ON c.list = 'countries' AND c.code = deathcntry
