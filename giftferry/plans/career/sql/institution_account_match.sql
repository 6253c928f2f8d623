WITH used AS (
    SELECT code, label, min(code) OVER (PARTITION BY label) AS lowest,
           (SELECT min(target_id) FROM target_records
            WHERE source_table = 'accounts' AND external_id IS NOT NULL AND record_name = label) AS account_id
    FROM code_labels
    WHERE list = 'institutions' AND label <> code AND code IN (SELECT schlinstit FROM trimmed_school)
)
SELECT code AS institution_code, label AS institution_name, account_id,
       if(account_id IS NULL, 'inst_' || lowest, NULL) AS new_external_id,
       account_id IS NULL AND code = lowest AS creates_account
FROM used
