SELECT object_type, external_id, coalesce(attempts, 0) AS attempts, target_id, error_text,
       coalesce(status, 'not_sent') AS status
FROM (SELECT 'Occurrence' AS object_type, external_id FROM wealth_occurrence_load
      UNION ALL
      SELECT 'Assessment', external_id FROM rating_assessment_load)
LEFT JOIN stream_load_status USING (object_type, external_id)
