SELECT entity_id, 'rp_' || entity_id AS external_id, namefirst AS first_name, namelast AS last_name,
       date_added AS created_at, date_modified AS modified_at
FROM research_presence_merge
LEFT JOIN preferred_names ON nameid = entity_id
WHERE entity_id NOT IN (SELECT entity_id FROM account_crosswalk)
