WITH entries AS (
    SELECT pledge_xid, payment_xid || 'p-' AS prefix, 'payment' AS kind, amount, previous_due_at AS due_at
    FROM payment_due_date_lookup
    UNION ALL
    SELECT pledge_xid, paykey || 'i-', 'installment', balance, due_at FROM pledge_installments WHERE balance <> 0
)
SELECT prefix || c.external_id AS external_id, c.external_id AS commitment_id, kind, e.amount,
       coalesce(due_at, start_at)::DATE AS start_date
FROM entries e JOIN commitment_load c ON c.external_id = pledge_xid::VARCHAR
WHERE c.balance > 0
