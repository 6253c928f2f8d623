WITH RECURSIVE links (a, b) AS (
    SELECT DISTINCT unnest([person_id, partner_id]), unnest([partner_id, person_id])
    FROM current_spouses
    WHERE partner_id <> person_id
), reach (id, origin) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, origin FROM reach JOIN links ON a = id WHERE origin < b
), lowest AS (
    SELECT id, min(origin) AS chain_id FROM reach GROUP BY id
)
SELECT id AS entity_id, chain_id, count(*) OVER (PARTITION BY chain_id) AS chain_size,
       (SELECT count(*) FROM links WHERE a = id) AS partner_count
FROM lowest
QUALIFY chain_size >= 3
