-- The jobs of loaded persons whose status, occupation and industry are known.
SELECT j.*, 'j_' || jobskey AS external_id, contact_id, nullif(jobstitle[:255], '') AS job_title,
       nullif(o.label, '') AS occupation, nullif(i.label, '') AS industry, nullif(jobscodiv, '') AS division,
       nullif(jobscomm, '') AS comments,
       CASE WHEN jobsstatus IN ('act', 'actS') THEN 'Active' WHEN jobsstatus <> '' THEN s.label
            WHEN jobsstopdt < TIMESTAMP '2026-07-15' THEN 'No Longer at this Position' END AS status
FROM trimmed_jobs j
JOIN account_crosswalk ON entity_id = jobsid AND contact_id IS NOT NULL
JOIN code_labels s ON s.list = 'job_status' AND s.code = jobsstatus
JOIN code_labels o ON o.list = 'occupations' AND o.code = jobsoccup
JOIN code_labels i ON i.list = 'industries' AND i.code = jobsindust
