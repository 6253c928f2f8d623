-- Any website of the organization will do; the job takes the lowest.
SELECT coreid AS external_id,
       coalesce(nullif(concat_ws(' ',
           nullif(concat_ws(', ', nullif(concat_ws(' ', nullif(p.namelast, ''), nullif(p.namesuffix, '')), ''),
                                  nullif(concat_ws(' ', nullif(p.nametitle, ''), nullif(p.namefirst, '')), '')), ''),
           nullif(p.namemiddle, '')), ''), '(No Name)') AS account_name,
       c.label AS account_type, i.label AS industry, corecomm AS description,
       CASE WHEN coreconst = 'G' THEN '' WHEN coreconst IN ('C', 'CF') THEN 'D. Corporations'
            WHEN coreconst IN ('F', 'FF') THEN 'C. Foundations' ELSE 'F. Other Organizations' END AS donor_category,
       (SELECT min(intaddress) FROM trimmed_contact_point WHERE ownerid = coreid AND contains(intaddress, 'www'))
           AS website,
       t.target_id AS record_type_id, n.namefirst AS nickname, p.nameformn AS formal_name,
       p.namesalut AS formal_salutation, ps.nameformn AS president_salutation,
       corecrdate AS created_at, coredate AS modified_at
FROM trimmed_corebio
LEFT JOIN preferred_names p ON p.nameid = coreid
LEFT JOIN latest_names n ON n.nameid = coreid AND n.nametype = 'n'
LEFT JOIN latest_names ps ON ps.nameid = coreid AND ps.nametype = 'ps'
LEFT JOIN code_labels c ON c.list = 'constituent_types' AND c.code = coreconst
LEFT JOIN code_labels i ON i.list = 'industries' AND i.code = coreindust
LEFT JOIN record_type_ids t ON t.object_type = 'Account' AND t.record_name = CASE
    WHEN coreconst = 'IN' THEN 'Educational Institution' WHEN coreconst = 'G' THEN 'Other'
    WHEN coretbltyp = 'C' THEN 'Corporation' WHEN coretbltyp = 'F' THEN 'Foundation' ELSE 'Affiliated Organization' END
WHERE coretbltyp IN ('C', 'F', 'AL', '') AND coreid NOT IN (SELECT coreid FROM person_entities)
