WITH donor AS (
    SELECT * FROM trimmed_research WHERE source_table = 'donor' QUALIFY rowkey = max(rowkey) OVER (PARTITION BY ownerid)
)
SELECT 'rp_' || entity_id AS external_id, account_id, namefirst AS first_name, namelast AS last_name,
       l1.label AS profile_type, l2.label AS profile_phase, l3.label AS low_high, donrdate1 AS custom_date,
       coalesce(crdate, date_added) AS created_at, coalesce(moddate, date_modified) AS modified_at
FROM research_presence_merge
JOIN account_crosswalk USING (entity_id)
JOIN preferred_names ON nameid = entity_id
LEFT JOIN donor ON ownerid = entity_id
LEFT JOIN code_labels l1 ON l1.list = 'donor_lookup1' AND l1.code = donrlook1
LEFT JOIN code_labels l2 ON l2.list = 'donor_lookup2' AND l2.code = donrlook2
LEFT JOIN code_labels l3 ON l3.list = 'donor_lookup3' AND l3.code = donrlook3
