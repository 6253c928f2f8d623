SELECT *
FROM trimmed_corebio
WHERE coretbltyp = 'INDIV' OR (coretbltyp = '' AND coresex = 'M')
