WITH sent AS (
    SELECT external_id, comments FROM gift_transaction_load
    UNION ALL SELECT external_id, comments FROM scheduled_payment_load
    UNION ALL SELECT external_id, comments FROM open_writeoff_load
    UNION ALL SELECT external_id, comments FROM closed_payment_load
)
SELECT 'longest' AS check_name, 'comments' AS field_name, '' AS field_value,
       coalesce(max(length(comments)), 0) AS figure
FROM sent
UNION ALL
SELECT 'repeated_key', 'external_id', external_id, count(*) FROM sent GROUP BY external_id HAVING count(*) > 1
UNION ALL
SELECT 'picklist', 'data_source', data_source, count(*) FROM gift_transaction_load
WHERE data_source IS NOT NULL GROUP BY data_source
UNION ALL
SELECT 'picklist', 'class_2', class_2, count(*) FROM gift_transaction_load WHERE class_2 IS NOT NULL GROUP BY class_2
