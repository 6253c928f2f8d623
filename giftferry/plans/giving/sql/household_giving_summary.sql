WITH members AS (
    SELECT external_id AS household_id, unnest([primary_account_id, secondary_account_id]) AS account_id
    FROM household_account_load
), involved AS (
    SELECT external_id AS gift_id, donor_account_id AS account_id, true AS is_donor FROM gift_transaction_load
    UNION ALL
    SELECT transaction_id, recipient_account_id, false FROM gift_soft_credit_load
), once AS (
    SELECT household_id, gift_id, bool_or(is_donor) AS is_own FROM members JOIN involved USING (account_id) GROUP BY ALL
), yearly AS (
    SELECT household_id, year(transaction_at)::INTEGER AS gift_year,
           count(*) FILTER (is_own) AS own_gifts, coalesce(sum(amount) FILTER (is_own), 0) AS own_amount,
           count(*) FILTER (NOT is_own) AS credited_gifts,
           coalesce(sum(amount) FILTER (NOT is_own), 0) AS credited_amount
    FROM once JOIN gift_transaction_load ON external_id = gift_id
    WHERE transaction_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(own_amount) OVER (PARTITION BY household_id ORDER BY gift_year) AS lifetime_amount FROM yearly
