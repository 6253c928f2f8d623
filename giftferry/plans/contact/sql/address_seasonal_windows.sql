WITH months AS (
    SELECT addrkey, unnest(range(1, 13)) AS month,
           unnest([addrjan, addrfeb, addrmar, addrapr, addrmay, addrjun,
                   addrjul, addraug, addrsep, addroct, addrnov, addrdec]) AS flag,
           unnest([addrdec, addrjan, addrfeb, addrmar, addrapr, addrmay,
                   addrjun, addrjul, addraug, addrsep, addroct, addrnov]) AS flag_before
    FROM trimmed_address
), turns AS (
    SELECT addrkey, min(month) FILTER (flag = 'Y' AND flag_before = 'N') AS first_month,
           (min(month) FILTER (flag = 'N' AND flag_before = 'Y') + 10) % 12 + 1 AS last_month
    FROM months
    GROUP BY addrkey
)
SELECT addrkey, printf('%02d', first_month) AS start_month, if(first_month IS NULL, NULL, '01') AS start_day,
       printf('%02d', last_month) AS end_month,
       ['31', '28', '31', '30', '31', '30', '31', '31', '30', '31', '30', '31'][last_month] AS end_day
FROM turns
WHERE first_month IS NOT NULL OR last_month IS NOT NULL
