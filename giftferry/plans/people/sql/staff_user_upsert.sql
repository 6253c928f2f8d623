WITH staff AS (
    SELECT code AS id, label AS login
    FROM code_labels
    WHERE list = 'userlist' AND label <> 'svc_reports' AND code IN (
        SELECT ownerid FROM trimmed_research WHERE source_table IN ('solicitor', 'tasks')
        UNION
        SELECT relid
        FROM trimmed_relation JOIN code_labels ON list = 'relationships' AND code = relisa
        WHERE relisa IN ('pm', 'pmasst', 'pmdir', 'pmres', 'pms', 'pmsrd',
                         'sm01', 'sd01', 'st01', 'sv01', 'gsol', 'fpm')
    )
), legacy_name AS (
    SELECT * FROM trimmed_entity_name
    QUALIFY row_number() OVER (PARTITION BY nameid ORDER BY nametype NULLS FIRST, namekey DESC) = 1
), mail AS (
    SELECT ownerid, intaddress
    FROM trimmed_contact_point JOIN code_labels ON list = 'internetaddress_type' AND code = inttype
    WHERE contains(intaddress, 'quillmere.example')
    QUALIFY row_number() OVER (
        PARTITION BY ownerid
        ORDER BY intpref DESC NULLS LAST, intstop IS NOT NULL, inttype = 'feml', rowkey, source_table) = 1
)
SELECT s.id AS external_id, s.login AS external_username, coalesce(u.target_id, '') AS target_id,
       coalesce(u.first_name, namefirst) AS first_name, coalesce(u.last_name, namelast) AS last_name,
       coalesce(u.email, intaddress || '.inactive') AS email, coalesce(u.username, intaddress) AS username,
       coalesce(u.is_active, false) AS is_active, coalesce(u.profile_id, 'MINIMUM_ACCESS') AS profile_id,
       trim(lower(CASE WHEN u.first_name IS NOT NULL THEN u.first_name[:1] || u.last_name[:4]
                       ELSE namefirst[:1] || namelast[:4] END), ' ') AS user_alias
FROM staff s
LEFT JOIN legacy_name ON nameid = s.id
LEFT JOIN mail ON ownerid = s.id
LEFT JOIN target_records u ON u.source_table = 'users' AND u.last_name = namelast
QUALIFY count(*) OVER (PARTITION BY s.id) = 1
