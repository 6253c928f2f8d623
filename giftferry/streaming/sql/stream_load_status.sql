SELECT object_type, external_id, attempts, given_id AS target_id, if(given_id IS NULL, 'failed', 'loaded') AS status,
       if(given_id IS NULL, last_error, NULL) AS error_text, first_attempt_at, last_attempt_at
FROM (
    SELECT object_type, external_id, count(*) AS attempts, arg_min(target_id, age) AS given_id,
           max(error_text) FILTER (age = 1) AS last_error, min(loaded_at) AS first_attempt_at,
           max(loaded_at) AS last_attempt_at
    FROM load_attempts
    WHERE object_type IS NOT NULL AND external_id IS NOT NULL
    GROUP BY ALL
)
