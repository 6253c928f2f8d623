WITH listed AS (
    SELECT rowkey::VARCHAR AS external_id, ownerid AS owner_id, phnnumber AS phone_number, label AS usage_type,
           phnrest, crdate AS created_at, moddate AS modified_at
    FROM trimmed_contact_point JOIN code_labels ON list = 'phone_type' AND code = phntype
    WHERE source_table = 'phone' AND phnnumber <> '' AND NOT contains(label, 'E-Mail')
      AND NOT contains(label, 'Internet')
), slots AS (
    SELECT DISTINCT addrkey, addrid, addrtype, label, addrcrdate, addrdate, unnest([1, 2, 3]) AS slot,
           unnest([addrphone, addraltph, addrfaxph]) AS number, unnest([addrph1rst, addrph2rst, addrph3rst]) AS rest
    FROM trimmed_address JOIN code_labels ON list = 'address_types' AND code = addrtype
), combined AS (
    SELECT * FROM listed
    UNION ALL
    SELECT 'addr_' || slot || '_' || addrkey, addrid, number,
           CASE WHEN slot = 3 THEN if(addrtype IN ('af', 'bf'), 'Former Fax', 'Direct Fax')
                WHEN addrtype IN ('a', 'af', 's', 'w', 'altf', 'email', 'emailf', 'www', 'pf', '') THEN 'Home'
                WHEN addrtype IN ('b', 'bf', 'alb', 'emab') THEN 'Business' ELSE label END,
           rest, addrcrdate, addrdate
    FROM slots
    WHERE number <> '' AND NOT EXISTS (SELECT 1 FROM listed WHERE owner_id = addrid AND phone_number = number)
)
SELECT external_id, owner_id, phone_number, usage_type, label AS restriction, created_at, modified_at
FROM combined LEFT JOIN code_labels ON list = 'phone_restrictions' AND code = phnrest
