WITH pointers AS (
    SELECT gifttype AS line_type, unnest(['giftallkey', 'giftjntkey', 'giftplgkey', 'gifthnrkey']) AS pointer_column,
           unnest([giftallkey, giftjntkey, giftplgkey, gifthnrkey]) AS pointer
    FROM trimmed_gifts
    UNION ALL SELECT NULL, 'paylinkkey', paylinkkey FROM trimmed_payments
)
SELECT pointer_column, line_type, gifttype AS target_type, giftkey IS NULL AS is_dangling, count(*) AS row_count,
       count(DISTINCT pointer) AS target_count
FROM pointers LEFT JOIN trimmed_gifts ON giftkey = pointer
WHERE pointer > 5000 OR pointer IS NOT NULL AND pointer_column IN ('giftallkey', 'paylinkkey')
GROUP BY ALL
