WITH homes AS (
    SELECT r.*
    FROM target_records r JOIN stale_household_deletes ON account_id = target_id
    WHERE source_table = 'accounts' AND r.external_id IS NOT NULL
), seats AS (
    SELECT target_id, 'Primary Household Contact' AS seat, external_id || 'p' AS key, primary_member_id AS member
    FROM homes
    UNION ALL
    SELECT target_id, 'Secondary Household Contact', external_id || 's', secondary_member_id FROM homes
)
SELECT s.target_id AS household_account_id, seat AS member_role, key AS external_id, m.contact_id, true AS is_active
FROM seats s
JOIN target_records m ON m.source_table = 'accounts' AND m.target_id = member AND m.contact_id IS NOT NULL
