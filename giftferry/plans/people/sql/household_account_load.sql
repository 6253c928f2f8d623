SELECT head_id || 'H' AS external_id, head_id, second_id, pair_count, nameformn || ' Household' AS household_name,
       nameplural AS formal_name, namecsalut AS salutation, (nameplural <> '') IS TRUE AS formal_name_override,
       (namecsalut <> '') IS TRUE AS salutation_override,
       a.account_id AS primary_account_id, b.account_id AS secondary_account_id,
       (SELECT target_id FROM record_type_ids WHERE object_type = 'Account' AND record_name = 'Household')
           AS record_type_id
FROM (SELECT head_id, min(second_id) AS second_id, count(*) AS pair_count FROM household_roster GROUP BY head_id)
JOIN preferred_names ON nameid = head_id
LEFT JOIN account_crosswalk a ON a.entity_id = head_id
LEFT JOIN account_crosswalk b ON b.entity_id = second_id
