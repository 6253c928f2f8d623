SELECT l.giftkey, pledge_xid, xid AS payment_xid, l.gifttype, l.is_primary, giftamount AS amount,
       if(l.gifttype = 'w', abs(giftjntamt), 0)::DECIMAL(19, 4) AS writeoff, giftid AS donor_id, giftrest AS fund,
       gifttender AS tender_code, gifteffdat AS effective_at, giftcrdate AS created_at, giftdate AS modified_at,
       row_number() OVER (PARTITION BY pledge_xid
                          ORDER BY l.gifttype DESC, gifteffdat NULLS FIRST, xid, l.giftkey) AS seq
FROM ledger_lines l
JOIN pledge_lines p ON p.giftkey = giftplgkey
WHERE l.gifttype IN ('y', 'b', 'w') AND xid IS NOT NULL AND giftplgkey > 5000
