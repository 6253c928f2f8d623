WITH kept AS (
    SELECT DISTINCT a.*, account_id, label AS usage_type,
           (addrmc1 = 'Y' AND NOT starts_with(label, 'Former')) IS TRUE AS eligible
    FROM trimmed_address a
    JOIN account_crosswalk ON entity_id = addrid
    JOIN code_labels ON list = 'address_types' AND code = addrtype
    WHERE NOT (contains(label, 'E-Mail') OR contains(label, 'Internet') OR contains(label, 'Phone'))
      AND concat(addrline1, addrline2, addrline3, addrcity, addrplace, addrzipcod, addrcntry) <> ''
)
SELECT addrkey::VARCHAR AS external_id, account_id AS parent_id, usage_type,
       if(usage_type IN ('Home', 'Other', 'Mailing', 'Billing', 'Shipping'), usage_type, 'Other') AS address_type,
       eligible AND row_number() OVER (
           PARTITION BY addrid, eligible
           ORDER BY if(addrlocatr = 'g', 0, 1), if(addrjul = 'Y', 0, 1), addrdate DESC NULLS LAST, addrkey) = 1
           AS is_primary,
       street, city, state, postal_code, country, addrcounty AS county,
       nullif(l.label, '') AS locator, nullif(s.label, '') AS data_source, active_from, active_to,
       start_month, start_day, end_month, end_day, created_at, modified_at
FROM kept
JOIN address_cleanup USING (addrkey)
LEFT JOIN address_seasonal_windows USING (addrkey)
LEFT JOIN code_labels l ON l.list = 'locators' AND l.code = addrlocatr
LEFT JOIN code_labels s ON s.list = 'source_types' AND s.code = addrsource
