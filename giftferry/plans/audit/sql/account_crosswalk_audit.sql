WITH due AS (
    SELECT coreid, coreid IN (SELECT coreid FROM person_entities) AS is_person,
           (SELECT count(*) FROM target_records WHERE source_table = 'accounts' AND external_id = coreid) AS accounts
    FROM trimmed_corebio
    WHERE coretbltyp IN ('INDIV', 'C', 'F', 'AL', '')
)
SELECT coreid AS entity_id, if(is_person, 'person', 'organization') AS kind,
       CASE WHEN accounts = 0 THEN 'no_account' WHEN is_person = (contact_id IS NULL) THEN 'wrong_kind'
            WHEN accounts > 1 THEN 'several_accounts' END AS problem,
       accounts AS account_count,
       (SELECT coalesce(sum(giftamount), 0) FROM trimmed_gifts WHERE giftid = coreid
           AND gifttype IN ('g', 'y')) AS giving
FROM due LEFT JOIN account_crosswalk a ON a.entity_id = coreid
WHERE problem IS NOT NULL
