SELECT s.source_table, count(rowkey) AS row_count, count(DISTINCT ownerid) AS owner_count
FROM (SELECT unnest(['attribute', 'customprospect', 'demogrph', 'donor', 'finance', 'media', 'rating',
                     'research_source', 'screener']) AS source_table) s
LEFT JOIN prospect_research USING (source_table)
GROUP BY s.source_table
