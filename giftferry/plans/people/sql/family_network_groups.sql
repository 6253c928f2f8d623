WITH RECURSIVE ties AS (
    SELECT relid, relrelatid
    FROM trimmed_relation
    WHERE relisagrp = 'f' AND relwhogrp = 'f' AND relid <> '' AND relrelatid <> '' AND relid <> relrelatid
), links (a, b) AS (
    SELECT DISTINCT unnest([relid, relrelatid]), unnest([relrelatid, relid]) FROM ties
), reach (id, origin) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, origin FROM reach JOIN links ON a = id WHERE origin < b
), lowest AS (
    SELECT id, min(origin) AS family_id FROM reach GROUP BY id
)
SELECT id AS entity_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       (SELECT count(*) FROM links WHERE a = id) AS relative_count
FROM lowest
