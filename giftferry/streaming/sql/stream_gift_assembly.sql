SELECT xid, count(*) AS line_count, count(*) FILTER (NOT is_primary) AS joint_lines, sum(giftamount) AS amount,
       min(giftid) FILTER (is_primary) AS donor_id, count(DISTINCT giftid) AS donor_count
FROM ledger_lines
WHERE gifttype = 'g' AND xid IS NOT NULL
GROUP BY xid
