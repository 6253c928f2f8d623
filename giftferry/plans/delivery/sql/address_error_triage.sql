SELECT error_class, field_name, field_value, count(*) AS attempt_count, count(DISTINCT external_id) AS address_count
FROM (
    SELECT regexp_extract(error_text, '^[^:]*:') AS error_class, external_id,
           unnest(['address_type', 'state_name', 'country_name', 'error_text']) AS field_name,
           unnest([address_type, state_name, country_name, error_text]) AS field_value
    FROM load_attempts
    WHERE object_type = 'Address' AND error_text IS NOT NULL
)
WHERE field_value IS NOT NULL
GROUP BY ALL
