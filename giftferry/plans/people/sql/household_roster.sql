-- Every couple once, and every person in no couple.
WITH couples AS (
    SELECT DISTINCT head_id, coalesce(second_id, head_id || 'S') AS second_id FROM household_head_election
)
SELECT * FROM couples
UNION ALL
SELECT coreid, NULL
FROM householders
WHERE coreid IN (SELECT coreid FROM person_entities)
  AND coreid NOT IN (SELECT head_id FROM couples UNION SELECT second_id FROM couples)
