WITH checked (check_name, key) AS (
    SELECT 'name_key', namekey::VARCHAR FROM trimmed_entity_name
    UNION ALL SELECT 'address_key', addrkey::VARCHAR FROM trimmed_address
    UNION ALL SELECT 'gift_key', giftkey::VARCHAR FROM trimmed_gifts
    UNION ALL SELECT 'contact_key', source_table || ':' || rowkey FROM trimmed_contact_point
    UNION ALL SELECT 'donor_owner', ownerid FROM trimmed_research WHERE source_table = 'donor'
    UNION ALL SELECT 'account_external_id', external_id FROM trimmed_target_extract WHERE source_table = 'accounts'
)
SELECT check_name, if(key IS NULL, 'null', 'repeated') AS problem, coalesce(key, '') AS key_value, count(*) AS row_count
FROM checked
GROUP BY check_name, key
HAVING key IS NULL OR count(*) > 1
