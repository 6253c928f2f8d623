-- The last-entered name of each type of each entity. A nickname needs a first name.
SELECT *
FROM trimmed_entity_name
WHERE nameid IS NOT NULL AND (nametype <> 'n' OR namefirst <> '')
QUALIFY row_number() OVER (PARTITION BY nameid, nametype ORDER BY namekey DESC) = 1
