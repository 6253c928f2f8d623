-- The target's answers, each once, numbered from the last one of each key.
SELECT *,
       row_number() OVER (PARTITION BY object_type, external_id ORDER BY loaded_at DESC NULLS LAST, rowno DESC) AS age
FROM (SELECT DISTINCT * FROM trimmed_target_extract WHERE source_table = 'load_results')
