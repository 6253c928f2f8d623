WITH offered (kind, external_id, owner_id, fault) AS (
    SELECT 'name', namekey::VARCHAR, nameid, if(label IS NULL, 'unknown_type', NULL)
    FROM trimmed_entity_name LEFT JOIN code_labels ON list = 'name_types' AND code = nametype
    UNION
    SELECT 'address', addrkey::VARCHAR, addrid,
           CASE WHEN label IS NULL THEN 'unknown_type'
                WHEN regexp_matches(label, 'E-Mail|Internet|Phone') THEN 'not_postal'
                WHEN concat(addrline1, addrline2, addrline3, addrcity, addrplace, addrzipcod, addrcntry) = ''
                    THEN 'empty' END
    FROM trimmed_address LEFT JOIN code_labels ON list = 'address_types' AND code = addrtype
    UNION
    SELECT 'phone', rowkey::VARCHAR, ownerid,
           CASE WHEN coalesce(phnnumber, '') = '' THEN 'no_number' WHEN label IS NULL THEN 'unknown_type'
                WHEN regexp_matches(label, 'E-Mail|Internet') THEN 'not_a_phone' END
    FROM trimmed_contact_point LEFT JOIN code_labels ON list = 'phone_type' AND code = phntype
    WHERE source_table = 'phone'
    UNION
    SELECT 'phone', id, addrid,
           CASE WHEN label IS NULL THEN 'unknown_type'
                WHEN id NOT IN (SELECT external_id FROM phone_consolidation) THEN 'already_in_phone_table' END
    FROM (SELECT 'addr_' || unnest([1, 2, 3]) || '_' || addrkey AS id, addrid, addrtype,
                 unnest([addrphone, addraltph, addrfaxph]) AS number FROM trimmed_address)
    LEFT JOIN code_labels ON list = 'address_types' AND code = addrtype
    WHERE number <> ''
    UNION
    SELECT 'email', rowkey::VARCHAR, ownerid, if(label IS NULL, 'unknown_type', NULL)
    FROM trimmed_contact_point LEFT JOIN code_labels ON list = 'internetaddress_type' AND code = inttype
    WHERE source_table = 'internetaddress'
    UNION
    SELECT 'job', 'j_' || jobskey, jobsid,
           CASE WHEN s.label IS NULL THEN 'unknown_status' WHEN o.label IS NULL THEN 'unknown_occupation'
                WHEN i.label IS NULL THEN 'unknown_industry'
                WHEN jobscpnyid <> '' AND account_id IS NULL THEN 'no_employer_account' END
    FROM trimmed_jobs
    LEFT JOIN code_labels s ON s.list = 'job_status' AND s.code = jobsstatus
    LEFT JOIN code_labels o ON o.list = 'occupations' AND o.code = jobsoccup
    LEFT JOIN code_labels i ON i.list = 'industries' AND i.code = jobsindust
    LEFT JOIN account_crosswalk ON entity_id = jobscpnyid AND contact_id IS NULL
), loaded (kind, external_id) AS (
    SELECT 'name', external_id FROM other_name_load
    UNION ALL SELECT 'address', external_id FROM address_load
    UNION ALL SELECT 'phone', external_id FROM phone_load
    UNION ALL SELECT 'email', external_id FROM email_load
    UNION ALL SELECT 'job', external_id FROM linked_employment_load
    UNION ALL SELECT 'job', external_id FROM unlinked_employment_load
)
SELECT kind, external_id, owner_id, coalesce(fault, if(account_id IS NULL, 'no_account', 'no_person_account')) AS reason
FROM offered
ANTI JOIN loaded USING (kind, external_id)
LEFT JOIN account_crosswalk ON entity_id = owner_id
