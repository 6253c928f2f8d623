SELECT entity_id, count(*) AS household_count, bool_or(entity_id = head_id) AS heads_one,
       min(external_id) AS first_household_id, max(external_id) AS last_household_id
FROM (SELECT external_id, head_id, unnest([head_id, second_id]) AS entity_id FROM household_account_load)
WHERE entity_id IS NOT NULL
GROUP BY entity_id
HAVING count(*) > 1
