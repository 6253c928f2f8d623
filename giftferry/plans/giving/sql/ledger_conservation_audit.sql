WITH paid AS (
    SELECT l.giftkey, route
    FROM pledge_payment_lines l
    LEFT JOIN code_labels ON list = 'tender' AND code = tender_code
    JOIN payment_rollup r ON r.pledge_xid = l.pledge_xid AND r.payment_xid = l.payment_xid
                         AND r.gifttype = l.gifttype AND r.tender IS NOT DISTINCT FROM label
    JOIN migrated_payments USING (first_giftkey)
), given AS (
    SELECT giftkey FROM outright_gift_lines JOIN gift_transaction_load ON external_id = xid::VARCHAR
), promised AS (
    SELECT giftkey FROM pledge_lines JOIN commitment_load ON external_id = pledge_xid::VARCHAR
), placed AS (
    SELECT CASE WHEN coalesce(gifttype, '') NOT IN ('g', 'p', 'e', 'mp', 'y', 'b', 'w') THEN 'out_of_scope'
                WHEN xid IS NULL THEN 'no_transaction_id'
                WHEN giftkey IN (SELECT giftkey FROM given) THEN 'outright_gift'
                WHEN giftkey IN (SELECT giftkey FROM promised) THEN 'commitment'
                ELSE coalesce(route, 'left_behind') END AS destination,
           coalesce(gifttype, '') AS gifttype, giftamount, giftjntamt
    FROM ledger_lines LEFT JOIN paid USING (giftkey)
)
SELECT destination, gifttype, count(*) AS line_count, coalesce(sum(giftamount), 0) AS amount,
       coalesce(sum(abs(giftjntamt)) FILTER (gifttype = 'w'), 0) AS written_off
FROM placed
GROUP BY destination, gifttype
