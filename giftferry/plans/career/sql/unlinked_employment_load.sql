WITH ordered AS (
    SELECT *, if(jobsdate < jobscrdate, jobsdate, jobscrdate) AS made,
           if(jobsdate < jobscrdate, jobscrdate, jobsdate) AS changed
    FROM jobs_of_persons
    WHERE jobscpnyid IS NULL OR jobscpnyid = ''
)
SELECT external_id, contact_id, 'EMPLOYER_PLACEHOLDER' AS employer_account_id,
       coalesce(nullif(jobsconame, ''), 'Unknown') AS employer_name, job_title, occupation, industry, division,
       comments, status, jobsstrtdt AS start_at, jobsstopdt AS end_at,
       if(year(made) < 1905, NULL, made) AS created_at, if(year(made) < 1905, NULL, changed) AS modified_at
FROM ordered
