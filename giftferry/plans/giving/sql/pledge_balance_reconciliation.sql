SELECT external_id AS commitment_id, amount AS pledged, paid, balance,
       (coalesce(amount, 0) - paid - coalesce(balance, 0))::DECIMAL(38, 4) AS payment_gap,
       (owed - coalesce(balance, 0))::DECIMAL(38, 4) AS installment_gap, owed IS NOT NULL AS has_installments
FROM commitment_load
LEFT JOIN (SELECT pledge_xid::VARCHAR AS external_id, coalesce(sum(balance), 0) AS owed
           FROM pledge_installments WHERE paykey IS NOT NULL GROUP BY 1) USING (external_id)
WHERE payment_gap <> 0 OR installment_gap <> 0
