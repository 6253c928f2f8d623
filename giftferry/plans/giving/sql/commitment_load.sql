WITH sums AS (
    SELECT pledge_xid, sum(pledged)::DECIMAL(19, 4) AS amount, sum(balance)::DECIMAL(19, 4) AS balance,
           sum(paid)::DECIMAL(19, 4) AS paid
    FROM pledge_lines
    GROUP BY pledge_xid
)
SELECT pledge_xid::VARCHAR AS external_id, account_id AS donor_account_id,
       concat(account_name, ' - ', strftime(gifteffdat, '%m/%d/%Y'), ' - ',
              CASE gifttype WHEN 'mp' THEN 'Match Pledge' WHEN 'e' THEN 'Expectancy'
                   ELSE 'Pledge' END) AS commitment_name,
       amount, balance, paid, if(balance = 0, 'Closed', 'Active') AS status,
       coalesce((SELECT min(payduedate) FROM trimmed_payments WHERE paylinkkey = pledge_xid), gifteffdat) AS start_at,
       coalesce((SELECT max(payduedate) FROM trimmed_payments WHERE paylinkkey = pledge_xid), gifteffdat) AS end_at,
       (SELECT min(c.external_id) FROM campaign_load c WHERE c.external_id = if(giftcamp = '', 'default', giftcamp))
           AS campaign,
       if(giftrevoke = 'Y', 'Conditional', 'Unconditional') AS fulfillment, label AS vehicle,
       coalesce(giftcomm, '') AS comments, giftcrdate AS created_at, giftdate AS modified_at
FROM sums
JOIN trimmed_gifts ON giftkey = pledge_xid AND giftallkey = pledge_xid
JOIN account_crosswalk ON entity_id = giftid
LEFT JOIN code_labels ON list = 'tender' AND code = gifttender
