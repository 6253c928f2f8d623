WITH RECURSIVE links AS (
    SELECT id_a AS one, id_b AS other FROM duplicate_person_pairs UNION SELECT id_b, id_a FROM duplicate_person_pairs
), reached (retired_id, member) AS (
    SELECT one, one FROM links UNION SELECT retired_id, other FROM reached JOIN links ON one = member
), merges AS (
    SELECT retired_id, first(member ORDER BY account_id IS NULL, member) AS survivor_id, count(*) AS group_size
    FROM reached LEFT JOIN account_crosswalk ON entity_id = member
    GROUP BY retired_id HAVING survivor_id <> retired_id
), cells (table_name, column_name, id) AS (
    SELECT 'entity_name', 'nameid', nameid FROM (SELECT DISTINCT * FROM trimmed_entity_name)
    UNION ALL SELECT 'relation', 'relid', relid FROM trimmed_relation
    UNION ALL SELECT 'relation', 'relrelatid', relrelatid FROM trimmed_relation
    UNION ALL SELECT 'address', 'addrid', addrid FROM (SELECT DISTINCT * FROM trimmed_address)
    UNION ALL SELECT 'contact_point', 'ownerid', ownerid FROM trimmed_contact_point
    UNION ALL SELECT 'school', 'schlid', schlid FROM trimmed_school
    UNION ALL SELECT 'jobs', 'jobsid', jobsid FROM trimmed_jobs
    UNION ALL SELECT 'jobs', 'jobscpnyid', jobscpnyid FROM trimmed_jobs
    UNION ALL SELECT 'gifts', 'giftid', giftid FROM trimmed_gifts
    UNION ALL SELECT 'research', 'ownerid', ownerid FROM trimmed_research
)
SELECT DISTINCT retired_id, table_name, column_name, survivor_id, group_size,
       count(*) OVER (PARTITION BY table_name, column_name, id) AS moved_rows,
       count(*) OVER (PARTITION BY table_name, column_name, coalesce(survivor_id, id)) AS survivor_rows
FROM cells LEFT JOIN merges ON retired_id = id
QUALIFY retired_id IS NOT NULL
