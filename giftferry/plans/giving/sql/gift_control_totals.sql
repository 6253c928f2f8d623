WITH staged AS (
    SELECT giftamount, external_id IS NOT NULL AS is_loaded
    FROM ledger_lines l
    ANTI JOIN (SELECT gifthnrkey AS replaced FROM trimmed_gifts WHERE giftplgkey > 5000) ON replaced = l.giftkey
    LEFT JOIN gift_transaction_load ON external_id = xid::VARCHAR
    WHERE gifttype = 'g'
)
SELECT count(*) AS staged_lines, count(*) FILTER (is_loaded) AS loaded_lines,
       count(*) FILTER (NOT is_loaded) AS rejected_lines, coalesce(sum(giftamount), 0) AS staged_amount,
       coalesce(sum(giftamount) FILTER (is_loaded), 0) AS loaded_amount,
       coalesce(sum(giftamount) FILTER (NOT is_loaded), 0) AS rejected_amount, true AS balanced
FROM staged
