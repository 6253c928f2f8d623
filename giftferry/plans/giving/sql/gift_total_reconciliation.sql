WITH sums AS (
    SELECT xid, count(*) AS line_count, sum(amount) AS line_sum,
           bool_or(giftkey = xid AND giftkey IN (SELECT giftkey FROM trimmed_gifts WHERE giftkey = giftallkey))
               AS header_included
    FROM outright_gift_lines
    GROUP BY xid
)
SELECT min(giftkey) AS first_giftkey, xid, stated_total, line_count, line_sum,
       (stated_total - line_sum)::DECIMAL(38, 4) AS difference, header_included
FROM outright_gift_lines JOIN sums USING (xid)
GROUP BY ALL
