WITH dates (table_name, made, changed) AS (
    SELECT 'corebio', corecrdate, coredate FROM corebio
    UNION ALL SELECT 'entity_name', namecrdate, namedate FROM entity_name
    UNION ALL SELECT 'relation', relcrdate, reldate FROM relation
    UNION ALL SELECT 'address', addrcrdate, addrdate FROM address
    UNION ALL SELECT 'contact_point', crdate, moddate FROM contact_point
    UNION ALL SELECT 'school', schlcrdate, schldate FROM school
    UNION ALL SELECT 'jobs', jobscrdate, jobsdate FROM jobs
    UNION ALL SELECT 'gifts', giftcrdate, giftdate FROM gifts
    UNION ALL SELECT 'payments', paycrdate, paydate FROM payments
    UNION ALL SELECT 'research', crdate, moddate FROM research
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (made IS NULL OR changed IS NULL) AS missing,
       count(*) FILTER (changed < made) AS reversed,
       count(*) FILTER (year(made) <= 1900 OR year(changed) <= 1900) AS placeholder,
       count(*) FILTER (made > TIMESTAMP '2026-07-15' OR changed > TIMESTAMP '2026-07-15') AS in_future
FROM dates
GROUP BY table_name
