SELECT entity_id, 'attribute' IN found AS in_attribute, 'customprospect' IN found AS in_customprospect,
       'demogrph' IN found AS in_demogrph, 'donor' IN found AS in_donor, 'finance' IN found AS in_finance,
       'media' IN found AS in_media, 'rating' IN found AS in_rating, 'research_source' IN found AS in_research_source,
       'screener' IN found AS in_screener, date_added, date_modified
FROM (
    SELECT ownerid AS entity_id, list(DISTINCT source_table) AS found, min(crdate) AS date_added,
           max(moddate) AS date_modified
    FROM prospect_research
    WHERE ownerid IS NOT NULL
    GROUP BY ownerid
)
