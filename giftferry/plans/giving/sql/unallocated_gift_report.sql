SELECT fund, count(*) AS line_count, count(DISTINCT xid) AS gift_count, coalesce(sum(l.amount), 0) AS amount
FROM outright_gift_lines l JOIN gift_transaction_load t ON t.external_id = xid::VARCHAR
WHERE NOT EXISTS (SELECT 1 FROM designation_load d WHERE d.external_id = if(fund = '', 'default', fund))
GROUP BY fund
