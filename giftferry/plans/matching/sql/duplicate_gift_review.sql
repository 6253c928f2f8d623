SELECT external_id::BIGINT AS xid, donor_account_id, transaction_at::DATE AS given_on, amount,
       min(external_id::BIGINT) OVER alike AS first_xid, count(*) OVER alike AS copies
FROM gift_transaction_load
WHERE transaction_at IS NOT NULL
WINDOW alike AS (PARTITION BY donor_account_id, transaction_at::DATE, amount)
QUALIFY xid > first_xid
