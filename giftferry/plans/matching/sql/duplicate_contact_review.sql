WITH entries AS (
    SELECT *, regexp_replace(lower(phnnumber), '(\d)[ ,(]*(?:x|ext|extension)[.: ]*(\d)', '\1x\2', 'g') AS typed,
           regexp_replace(typed, '\b((19|20)\d\d[./-][01]?\d[./-][0-3]?\d|([0-3]?\d[./-]){2}(19|20)\d\d)\b', ';', 'g')
               AS undated,
           regexp_extract_all(regexp_replace(undated, '(\d{3}[).-] ?\d{3}[.-]\d{4})[ /]+', '\1;', 'g'),
                              '\d[\da-z]*([.-][\da-z]+|[ ()./-]+\d[\da-z]*)*') AS runs
    FROM trimmed_contact_point
), spelled AS (
    SELECT *, unnest(if(len(dialled) > 0, dialled, [regexp_replace(typed, '[^\pL\pN]', '', 'g')])) AS bare
    FROM (SELECT *, [n FOR n IN [translate(run, ' ()./-', '') FOR run IN runs] IF length(n) >= 7] AS dialled
          FROM entries)
), points AS (
    SELECT DISTINCT source_table, rowkey, ownerid AS owner_id,
           CASE WHEN source_table = 'internetaddress' THEN lower(intaddress)
                WHEN source_table = 'phone' THEN if(bare SIMILAR TO '1\w{10}(x\d+)?', bare[2:], bare) END AS value
    FROM spelled
)
SELECT source_table, rowkey, owner_id, value, min(rowkey) OVER alike AS first_rowkey, count(*) OVER alike AS copies
FROM points
WHERE owner_id IS NOT NULL AND value <> ''
WINDOW alike AS (PARTITION BY source_table, owner_id, value)
QUALIFY rowkey > first_rowkey
