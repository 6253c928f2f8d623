WITH loaded AS (
    SELECT r.* FROM trimmed_relation r JOIN contact_relation_load ON external_id = relkey || '-' || relrevkey
)
SELECT e.relkey, e.relrevkey, e.relid, e.relrelatid, e.relisa, e.relwhose,
       CASE WHEN l.relkey IS NULL THEN 'unknown_role'
            WHEN a.contact_id IS NULL OR b.contact_id IS NULL THEN 'no_person_account'
            WHEN e.relid = e.relrelatid THEN 'self_edge'
            WHEN pair_name IS NULL THEN 'pair_not_approved' ELSE 'no_mirror_key' END AS reason
FROM trimmed_relation e
LEFT JOIN labelled_relations l ON l.relkey = e.relkey
LEFT JOIN family_role_pair_load USING (role_name, related_role_name)
LEFT JOIN account_crosswalk a ON a.entity_id = e.relid
LEFT JOIN account_crosswalk b ON b.entity_id = e.relrelatid
WHERE e.relkey NOT IN (SELECT relkey FROM loaded)
  AND NOT EXISTS (
      SELECT 1 FROM loaded m WHERE m.relrevkey = e.relkey AND m.relid = e.relrelatid AND m.relrelatid = e.relid)
