SELECT external_id, j.contact_id, e.account_id AS employer_account_id, e.account_name AS employer_name,
       job_title, occupation, industry, division, comments, status,
       jobskey IN (SELECT max(jobskey) FROM trimmed_jobs WHERE jobsstatus = 'act' GROUP BY jobsid) AS is_primary,
       jobsstrtdt AS start_at, jobsstopdt AS end_at, jobscrdate AS created_at, jobsdate AS modified_at
FROM jobs_of_persons j
JOIN account_crosswalk e ON e.entity_id = jobscpnyid AND e.contact_id IS NULL
WHERE jobscpnyid <> ''
