WITH chosen AS (
    SELECT relid AS person_id, relkey, relisa AS own_role, relwhose AS partner_role, relrelatid AS partner_id,
           count(*) OVER (PARTITION BY relid) AS edge_count
    FROM trimmed_relation
    WHERE relisa IN ('sp', 'lp', 'ssp', 'dsp') AND relid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY relid ORDER BY reldate DESC NULLS LAST, relkey DESC) = 1
)
SELECT a.*, EXISTS (SELECT 1 FROM chosen b WHERE b.person_id = a.partner_id AND b.partner_id = a.person_id) AS is_mutual
FROM chosen a
