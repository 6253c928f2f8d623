-- Entities with a known constituency and a preferred name.
SELECT c.*, n.*, label AS constituency
FROM trimmed_corebio c
JOIN code_labels ON list = 'constituent_types' AND code = coreconst
JOIN preferred_names n ON nameid = coreid
