WITH sent (load_name, field_name, field_value) AS (
    SELECT 'person_account_load', unnest(['marital_status', 'gender']), unnest([marital_status, gender])
    FROM person_account_load
    UNION ALL SELECT 'constituent_role_load', 'role_type', role_type FROM constituent_role_load
    UNION ALL SELECT 'address_load', unnest(['county', 'locator']), unnest([county, locator]) FROM address_load
    UNION ALL SELECT 'phone_load', unnest(['usage_type', 'data_source', 'restriction']),
                     unnest([usage_type, data_source, restriction]) FROM phone_load
    UNION ALL SELECT 'email_load', unnest(['usage_type', 'data_source', 'restriction']),
                     unnest([usage_type, data_source, restriction]) FROM email_load
    UNION ALL SELECT 'linked_employment_load', unnest(['industry', 'division']), unnest([industry, division])
              FROM linked_employment_load
    UNION ALL SELECT 'gift_transaction_load', 'payment_method', payment_method FROM gift_transaction_load
)
SELECT load_name, field_name, field_value, count(*) AS row_count FROM sent WHERE field_value IS NOT NULL GROUP BY ALL
