-- The research rows that are about prospects.
SELECT *
FROM trimmed_research
WHERE (source_table = 'attribute' AND attrgroup = 'pt')
   OR source_table IN ('customprospect', 'demogrph', 'donor', 'finance', 'media', 'rating', 'research_source',
       'screener')
