SELECT relkey || '-' || relrevkey AS external_id, a.contact_id, b.contact_id AS related_contact_id,
       role_name, related_role_name, coalesce(relstrtdat, relstopdat) AS start_at, relstopdat AS end_at,
       least(relcrdate, reldate) AS created_at, greatest(relcrdate, reldate) AS modified_at
FROM labelled_relations
JOIN family_role_pair_load USING (role_name, related_role_name)
JOIN account_crosswalk a ON a.entity_id = relid AND a.contact_id IS NOT NULL
JOIN account_crosswalk b ON b.entity_id = relrelatid AND b.contact_id IS NOT NULL
WHERE relrevkey IS NOT NULL AND a.account_id <> b.account_id
