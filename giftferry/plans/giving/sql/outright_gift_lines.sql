SELECT giftkey, xid, is_primary, giftid AS donor_id, giftrest AS fund, giftamount AS amount, gifttotal AS stated_total
FROM ledger_lines l
ANTI JOIN (SELECT gifthnrkey AS replaced FROM trimmed_gifts WHERE giftplgkey > 5000) ON replaced = l.giftkey
WHERE gifttype = 'g' AND xid IS NOT NULL
