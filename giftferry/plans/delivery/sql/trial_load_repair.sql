WITH offered (object_type, load_name, external_id) AS (
    SELECT 'Address', 'address_load', external_id FROM address_load
    UNION ALL SELECT 'Occurrence', 'wealth_occurrence_load', external_id FROM wealth_occurrence_load
    UNION ALL SELECT 'Occurrence', 'note_occurrence_load', external_id FROM note_occurrence_load
    UNION ALL SELECT 'Assessment', 'demographic_assessment_load', external_id FROM demographic_assessment_load
    UNION ALL SELECT 'Assessment', 'rating_assessment_load', external_id FROM rating_assessment_load
), answers AS (
    SELECT * FROM load_attempts WHERE object_type IN ('Address', 'Occurrence', 'Assessment') AND external_id IS NOT NULL
), fates AS (
    SELECT object_type, external_id, load_name, count(age) AS attempts,
           if(load_name IS NULL, NULL, arg_min(target_id, age)) AS kept_id,
           max(error_text) FILTER (age = 1) AS last_error
    FROM offered FULL JOIN answers USING (object_type, external_id)
    GROUP BY object_type, external_id, load_name
)
SELECT object_type, external_id, '' AS target_id, if(attempts = 0, 'send', 'resend') AS action, load_name, kept_id,
       attempts, last_error AS error_text
FROM fates WHERE load_name IS NOT NULL AND kept_id IS NULL
UNION
SELECT object_type, external_id, target_id, if(load_name IS NULL, 'delete_obsolete', 'delete_double'), load_name,
       kept_id, attempts, NULL
FROM fates JOIN answers USING (object_type, external_id)
WHERE target_id IS NOT NULL AND target_id NOT IN (SELECT kept_id FROM fates WHERE kept_id IS NOT NULL)
