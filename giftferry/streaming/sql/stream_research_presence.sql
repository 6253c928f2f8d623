SELECT ownerid AS entity_id, string_agg(DISTINCT source_table, ',' ORDER BY source_table) AS sources,
       count(*) AS row_count, min(crdate) AS date_added, max(moddate) AS date_modified
FROM prospect_research
WHERE ownerid IS NOT NULL
GROUP BY ownerid
