WITH fresh AS (
    SELECT coreid, nullif(concat_ws(' ', nullif(namefirst, ''), nullif(namelast, '')), '') AS name
    FROM person_entities LEFT JOIN preferred_names ON nameid = coreid
), merged AS (
    SELECT *, CASE WHEN entity_id IS NULL THEN 'insert' WHEN coreid IS NULL THEN 'keep'
                   WHEN name IS NOT NULL AND name IS DISTINCT FROM account_name THEN 'update'
                   ELSE 'unchanged' END AS action
    FROM fresh FULL JOIN (SELECT * FROM account_crosswalk WHERE contact_id IS NOT NULL) ON entity_id = coreid
)
SELECT coalesce(coreid, entity_id) AS external_id, action, account_id, account_name AS previous_name,
       if(action IN ('insert', 'update'), name, account_name) AS account_name
FROM merged
