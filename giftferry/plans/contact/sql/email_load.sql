SELECT rowkey::VARCHAR AS external_id, account_id AS parent_id, t.label AS usage_type,
       row_number() OVER (
           PARTITION BY ownerid
           ORDER BY intpref DESC NULLS LAST, intrest NULLS FIRST, intpubfl DESC NULLS LAST, intstop NULLS FIRST,
                    list_position(['email', 'addEM'], inttype) NULLS LAST, intstart NULLS FIRST,
                    crdate DESC NULLS LAST, rowkey) = 1 AS is_primary,
       if(regexp_matches(intaddress, '(?s)@.*[.]'), lower(intaddress) || '.invalid', 'intaddr@x.com.invalid')
           AS email_address,
       if(regexp_matches(intaddress, '(?s)@.*[.]'), '', coalesce(intaddress, '')) AS web_address,
       inttype IN ('DNU', 'UNLIST', 'nlv') AS do_not_email, (intrest = 'NOSOL') IS TRUE AS do_not_solicit,
       coalesce(r.label, '') AS restriction, coalesce(s.label, '') AS data_source, coalesce(intcomm, '') AS comments,
       if(intstop IS NULL, intstart, coalesce(intstart, crdate)) AS active_from, intstop AS active_to,
       if(moddate < crdate, moddate, crdate) AS created_at, if(moddate < crdate, crdate, moddate) AS modified_at
FROM trimmed_contact_point
JOIN account_crosswalk ON entity_id = ownerid
JOIN code_labels t ON t.list = 'internetaddress_type' AND t.code = inttype
LEFT JOIN code_labels r ON r.list = 'phone_restrictions' AND r.code = intrest
LEFT JOIN code_labels s ON s.list = 'source_types' AND s.code = srccode
WHERE source_table = 'internetaddress'
