WITH funds AS (
    SELECT *, CASE WHEN chart_cred <> '' THEN chart_cred WHEN length(chart_acct) = 12 THEN chart_acct END AS account
    FROM trimmed_code_table
    WHERE list_name = 'chart_of_accounts'
)
SELECT if(table_code = '', 'default', table_code) AS external_id,
       if(table_code = '', 'Default', table_val) AS fund_name,
       chart_sort AS description, (table_actv = 'Y') IS TRUE AS is_active,
       coalesce(c.label, 'Other Purposes') AS category,
       account[1:5] AS ledger_code_1, account[7:12] AS ledger_code_2, nullif(chart_acct, '') AS account_number,
       nullif(g.label, '') AS goal, chart_strt AS start_at, chart_stop AS stop_at, table_date AS created_at
FROM funds
JOIN code_labels g ON g.list = 'campaign_goals' AND g.code = chart_goal
LEFT JOIN code_labels p ON p.list = 'account_cae' AND p.code = chart_cfae
LEFT JOIN code_labels c ON c.list = 'purpose_categories' AND c.code = p.label
