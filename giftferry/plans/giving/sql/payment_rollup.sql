SELECT g.*, giftcamp AS campaign_code, giftsolic AS appeal_code, giftbatch AS batch, giftchckno AS check_number,
       giftcomm AS comments, giftanon IS DISTINCT FROM 'N' AS anonymous
FROM (
    SELECT min(giftkey) AS first_giftkey, pledge_xid, payment_xid, gifttype, label AS tender, count(*) AS line_count,
           sum(amount + writeoff)::DECIMAL(19, 4) AS amount, min(donor_id) FILTER (is_primary) AS donor_id,
           max(effective_at) AS effective_at, max(created_at) AS created_at, max(modified_at) AS modified_at
    FROM pledge_payment_lines LEFT JOIN code_labels ON list = 'tender' AND code = tender_code
    GROUP BY pledge_xid, payment_xid, gifttype, label
) g
LEFT JOIN trimmed_gifts ON giftkey = payment_xid
