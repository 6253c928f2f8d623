-- DuckDB's levenshtein counts bytes (up to four per character), so it only narrows the pairs down; one edit is
-- stated as: equal but for one position.
WITH typed AS (
    SELECT trim(regexp_replace(regexp_replace(lower(jobsconame), '[,.]', '', 'g'), ' +', ' ', 'g'), ' ') AS a,
           count(*) AS job_count
    FROM trimmed_jobs
    WHERE coalesce(jobscpnyid, '') = ''
    GROUP BY a
), known AS (
    SELECT trim(regexp_replace(regexp_replace(lower(account_name), '[,.]', '', 'g'), ' +', ' ', 'g'), ' ') AS b,
           account_id, account_name
    FROM account_crosswalk JOIN trimmed_corebio ON coreid = entity_id
    WHERE contact_id IS NULL
), alike AS MATERIALIZED (
    SELECT * FROM typed JOIN known ON b <> '' AND abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
), closest AS (
    SELECT a, account_id, account_name, (a <> b)::INTEGER AS distance
    FROM alike
    WHERE list_bool_or([a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:])
                        FOR i IN range(length(a) + 1)])
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY distance, account_id) = 1
)
SELECT a AS typed_name, job_count, account_id, account_name, distance
FROM typed LEFT JOIN closest USING (a) WHERE a <> ''
