SELECT pledge_xid,
       row_number() OVER (PARTITION BY pledge_xid
                          ORDER BY payduedate NULLS FIRST, paydate NULLS FIRST, paykey NULLS FIRST, giftkey) AS seq,
       giftkey, paykey, payduedate AS due_at, paydueamt AS due_amount, paybalamt AS balance
FROM pledge_lines LEFT JOIN trimmed_payments ON paylinkkey = giftkey
