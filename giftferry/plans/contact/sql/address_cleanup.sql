WITH first_pass AS (
    SELECT *, (addrcity = 'Port Vesk, Vesk Islands 00417') IS TRUE AS run_together,
           if(addrstop > TIMESTAMP '2500-01-01', coalesce(addrstart, addrstop), addrstop) AS stop,
           if(addrstart > TIMESTAMP '2500-01-01', NULL, addrstart) AS start
    FROM trimmed_address
)
SELECT DISTINCT addrkey,
       regexp_replace(nullif(concat_ws(chr(10), nullif(addrline1, ''), nullif(addrline2, ''), nullif(addrline3, '')),
           ''),
                      '[\x01-\x08\x0b\x0c\x0e-\x1f]', ' ', 'g') AS street,
       if(run_together, 'Port Vesk', addrcity) AS city,
       if(run_together, 'Vesk Islands', coalesce(sf.label, s.label)) AS state,
       if(run_together, '00417', addrzipcod) AS postal_code,
       coalesce(cf.label, c.label) AS country,
       start AS active_from, if(year(stop) < 1753, start, stop) AS active_to,
       if(addrdate < addrcrdate, addrdate, addrcrdate) AS created_at,
       if(addrdate < addrcrdate, addrcrdate, addrdate) AS modified_at
FROM first_pass
LEFT JOIN code_labels s ON s.list = 'places' AND s.code = addrplace AND s.label <> ''
LEFT JOIN code_labels c ON c.list = 'countries' AND c.code = addrcntry AND c.label <> ''
LEFT JOIN code_labels sf ON sf.list = 'state_fixes' AND sf.code = s.label
LEFT JOIN code_labels cf ON cf.list = 'country_fixes' AND cf.code = c.label
