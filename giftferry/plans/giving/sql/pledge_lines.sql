SELECT p.giftkey, p.xid AS pledge_xid, p.gifttype, p.is_primary, p.giftamount AS balance, p.giftamtplg AS pledged,
       coalesce(sum(if(c.gifttype = 'w', abs(c.giftjntamt), c.giftamount))
                    FILTER (right(c.gifttype, 1) NOT IN ('v', 'j')), 0)::DECIMAL(19, 4) AS paid
FROM ledger_lines p
JOIN trimmed_gifts c ON c.giftplgkey = p.giftkey
WHERE p.gifttype IN ('p', 'e', 'mp') AND p.xid IS NOT NULL
GROUP BY ALL
