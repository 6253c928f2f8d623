WITH marked (check_name, owner_id, key) AS (
    SELECT 'preferred_name', nameid, namekey FROM trimmed_entity_name WHERE nametype = 'a'
    UNION SELECT 'mailing_address', addrid, addrkey FROM trimmed_address WHERE addrmc1 = 'Y' AND addrlocatr = 'g'
    UNION SELECT 'preferred_internet', ownerid, rowkey FROM trimmed_contact_point
          WHERE source_table = 'internetaddress' AND intpref = 'Y'
    UNION SELECT 'current_job', jobsid, jobskey FROM trimmed_jobs WHERE jobsstatus = 'act'
)
SELECT check_name, owner_id, count(*) AS marked_count, min(key) AS lowest_key, max(key) AS highest_key
FROM marked
WHERE owner_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
