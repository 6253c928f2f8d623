WITH received AS (
    SELECT pledge_xid, payment_xid, min(effective_at) AS paid_at, sum(amount)::DECIMAL(19, 4) AS amount
    FROM pledge_payment_lines
    WHERE gifttype <> 'w'
    GROUP BY ALL
), bracketed AS (
    SELECT r.*, max(due_at) FILTER (due_at < paid_at) AS earlier, min(due_at) FILTER (due_at >= paid_at) AS later
    FROM received r LEFT JOIN pledge_installments USING (pledge_xid)
    GROUP BY ALL
)
SELECT pledge_xid, payment_xid, paid_at, amount, coalesce(earlier, paid_at) AS previous_due_at,
       coalesce(later, paid_at) AS next_due_at, earlier IS NOT NULL AS has_previous, later IS NOT NULL AS has_next
FROM bracketed
